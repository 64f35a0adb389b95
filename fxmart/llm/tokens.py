"""Token ids of whole texts, as little-endian unsigned 32-bit numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import keep_text_batches_small

# The pieces of lower-cased Latin-1 text that a word-end BPE encodes one by one:
# runs of letters, English contractions, single digits, runs of other signs.
PIECES = re.compile(
    r"[a-zªµºß-öø-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-z0-9ªµºß-öø-ÿ²³¹¼-¾]+"
)
BEYOND_LATIN = re.compile("[^\x00-\xff]")
PROBE = "It's 12 Größen, NAÏVE!! we'll see ...\n\tx²\x1f_a-b"
# About 9 MB in each worker, which keeps them for its later tasks.
CACHED_PIECES = 100_000
_loaded: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with a tokenizer file, each distinct piece of text once per worker.

    The ids equal the tokenizer's own. Latin-1 texts are cut into pieces whose
    ids are remembered (100,000 at most); other texts, texts with the
    tokenizer's control strings, and tokenizers that cut pieces differently
    are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.control = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.by_piece = self._pieces(PROBE) == self._whole(PROBE)

    @classmethod
    def load(cls, tokenizer_file: str) -> TextEncoder:
        """The worker's encoder of this file; it outlives a task, and so do its pieces."""
        if tokenizer_file not in _loaded:
            _loaded[tokenizer_file] = cls(tokenizer_file)
        return _loaded[tokenizer_file]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else "".join(p for p, _ in self.as_bytes(piece))
        ids = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled))
        if len(self.known) < CACHED_PIECES and len(piece) < 64:
            self.known[piece] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        pieces = PIECES.findall(text.lower())
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [self._piece(p) if ids is None else ids for p, ids in zip(pieces, found, strict=True)]
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        if not self.by_piece or BEYOND_LATIN.search(text) or self.control.search(text):
            return self._whole(text)
        return self._pieces(text)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: id_col, piece, start, length and its token ``ids``.

    A document is the ids of its whole text followed by ``end_id``; only
    documents longer than ``capacity`` are cut, and only their last piece may
    be shorter. ``ids`` holds little-endian unsigned 32-bit numbers. Null and
    empty texts give the end id alone. Repeated rows are kept; other columns
    are dropped; an empty table gives an empty table.
    """
    end = end_id.to_bytes(4, "little")
    step = 4 * capacity

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder.load(tokenizer_file)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                rows = []
                for key, text in zip(part["key"], part["text"], strict=True):
                    ids = encoder.encode(text or "") + end
                    rows += [(key, at // step, at // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    keep_text_batches_small(docs.sparkSession)
    pieces = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInPandas(
        encode, f"key {kind}, piece int, start long, ids binary"
    )
    return pieces.select(
        F.col("key").alias(id_col), "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"
    )
