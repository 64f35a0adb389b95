"""Find personal data by pattern, and what patterns miss by a random field over a document's tokens."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import keep_text_batches_small

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
NUMBERS = re.compile(r"[0-9][0-9 ().-]*")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
LONG_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){8,}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
NAMES = re.compile(r"(?<![\w@.])[A-Za-z0-9_][A-Za-z0-9._%+-]*")
OTHER = len(KINDS)
ROUNDS = 8
AGREEMENT = 6.0
LEAST_SHARE = 0.02
MOST_DIGITS = 20


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of e-mail addresses, IP addresses, card and phone numbers, in text order.

    Per kind, these are the leftmost non-overlapping matches of its pattern that
    pass its check: parts up to 255, 14 to 19 digits with a right check digit,
    10 to 15 digits after a plus. The text is searched for signs that every
    match has, an @ or a digit, so long texts take one pass.
    """
    found = []
    end = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            found.append((start, 0, end))
    for zone in NUMBERS.finditer(text):
        at, number = zone.start(), zone.group()
        if len(number) < 7:
            continue
        for m in IP.finditer(number):
            # Only the first four digits are read: a text can hold numbers of any length.
            if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m.group().split(".")):
                found.append((at + m.start(), 1, at + m.end()))
        for m in CARD.finditer(number):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((at + m.start(), 2, at + m.end()))
        if at and text[at - 1] == "+":
            number = number.rstrip(" ().-")
            if len(number) > 2 and 10 <= sum(c.isdigit() for c in number) <= 15:
                found.append((at - 1, 3, at + len(number)))
    return sorted(found)


def shape_of(word: str) -> str:
    """How a token looks: its number of digits, up to ``MOST_DIGITS``, and which signs stand between them.

    There are a few thousand shapes at most, whatever the texts hold.
    """
    signs = "".join(sign for sign in " ().-+@" if sign in word)
    letters = "a" if any(c.isalpha() for c in word) else ""
    return f"{letters}{signs}{min(sum(c.isdigit() for c in word), MOST_DIGITS)}"


class Token:
    """A stretch of text that may be personal data: its place, label, shape, and what similar tokens have in common."""

    __slots__ = ("start", "end", "kind", "shape", "key")

    def __init__(self, text: str, start: int, end: int, kind: int):
        self.start, self.end, self.kind = start, end, kind
        word = text[start:end]
        digits = re.sub("[^0-9]", "", word)
        self.shape = shape_of(word)
        self.key = word.split("@")[0].lower() if kind == 0 or not digits.isdigit() or "." in word[:-1] else digits[-9:]


def tokens_of(text: str) -> list[Token]:
    """What the patterns found, other numbers of nine or more digits, and repeats of an address's name, in order."""
    found = pattern_spans(text)
    tokens = [Token(text, start, end, kind) for start, kind, end in found]
    taken = iter(found + [(len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(taken)
    others = []
    for zone in NUMBERS.finditer(text):
        if len(zone.group()) < 9:
            continue
        for m in LONG_NUMBER.finditer(zone.group()):
            others.append((zone.start() + m.start(), zone.start() + m.end()))
    names = {t.key for t in tokens if t.kind == 0 and len(t.key) >= 5}
    if names:
        for m in NAMES.finditer(text):
            name = m.group().rstrip(".")
            after = text[m.end() : m.end() + 1]
            if name.lower() in names and after != "@" and not after.isalnum():
                others.append((m.start(), m.start() + len(name)))
    for first, last in sorted(others):
        while end <= first:
            start, _, end = next(taken)
        if last <= start:
            token, word = Token(text, first, last, OTHER), text[first:last].lower()
            token.key = word if word in names else token.key
            tokens.append(token)
    return sorted(tokens, key=lambda t: (t.start, t.kind))


class EntityField:
    """A skip-chain conditional random field over the tokens of a document.

    Neighbouring tokens are linked in a chain. Each repeat is linked to a token
    with the same key that a pattern found, however far apart, or else to the
    repeat before it. What a pattern found is known; the labels of the other
    tokens follow from their shape, their neighbours and their repeats.
    """

    def __init__(self, shapes: dict[str, np.ndarray], follows: np.ndarray):
        self.shapes = shapes
        self.follows = np.log((follows + 1) / (follows + 1).sum(axis=1, keepdims=True)) / 2
        self.agrees = AGREEMENT * np.eye(len(KINDS) + 1)

    def _own(self, token: Token) -> np.ndarray:
        if token.kind != OTHER:
            return np.where(np.arange(len(KINDS) + 1) == token.kind, 0.0, -50.0)
        counts = self.shapes.get(token.shape, np.zeros(len(KINDS) + 1)) + np.eye(len(KINDS) + 1)[OTHER]
        return np.log(np.maximum(counts / counts.sum(), LEAST_SHARE))

    def labels(self, tokens: list[Token]) -> np.ndarray:
        """The likeliest label of each token after ``ROUNDS`` of message passing along all links."""
        last: dict[str, int] = {}
        known = {t.key: t.kind for t in tokens if t.kind != OTHER}
        own = np.array([self._own(t) for t in tokens])
        links, tables = [], []
        for i, token in enumerate(tokens):
            if i:
                links.append((i - 1, i))
                tables.append(self.follows)
            if token.kind == OTHER and token.key in known:
                # The other end's label is certain, so this link is evidence of the repeat's own.
                own[i] += self.agrees[known[token.key]]
            elif token.kind == OTHER and token.key in last:
                links.append((last[token.key], i))
                tables.append(self.agrees)
            last[token.key] = i
        if not links:
            return own.argmax(axis=1)
        pairs = np.array(links)
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        table = np.array(tables + [t.T for t in tables])
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = (belief[source] - sent[back])[:, :, None] + table
            top = new.max(axis=1, keepdims=True)
            new = np.log(np.exp(new - top).sum(axis=1)) + top[:, 0]
            sent = (sent + new - new.max(axis=1, keepdims=True)) / 2
        np.add.at(own, target, sent)
        return own.argmax(axis=1)

    def spans(self, text: str) -> list[tuple[int, int, str, bool]]:
        """Spans (start, end, kind, whether a pattern found it) of a text's personal data, in text order."""
        tokens = tokens_of(text)
        if any(t.kind == OTHER for t in tokens):
            kinds = self.labels(tokens)
        else:
            kinds = [t.kind for t in tokens]
        found = [(t.start, k, t.end, t.kind != OTHER) for t, k in zip(tokens, kinds, strict=True) if k != OTHER]
        return [(start, end, KINDS[k], known) for start, k, end, known in sorted(found)]


def learn(docs: DataFrame) -> EntityField:
    """Learn the field from all texts: how often each shape has each label, and which labels follow each other.

    What the patterns find serves as labels.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                tokens = tokens_of(text or "")
                shapes.update((t.shape, t.kind) for t in tokens)
                # A repeat follows its neighbours as what it repeats, else many repeats would count against each other.
                known = {t.key: t.kind for t in tokens if t.kind != OTHER}
                kinds = [known.get(t.key, OTHER) if t.kind == OTHER else t.kind for t in tokens]
                shapes.update((None, a * 8 + b) for a, b in zip(kinds, kinds[1:], strict=False))
            if len(shapes) > 50_000:
                yield pd.DataFrame([(*k, n) for k, n in shapes.items()], columns=["shape", "kind", "n"])
                shapes.clear()
        yield pd.DataFrame([(*k, n) for k, n in shapes.items()], columns=["shape", "kind", "n"])

    keep_text_batches_small(docs.sparkSession)
    counts = docs.select("text").mapInPandas(count, "shape string, kind int, n long").groupBy("shape", "kind")
    shapes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(KINDS) + 1))
    follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))
    for shape, kind, n in counts.agg(F.sum("n")).collect():
        if shape is None:
            follows[kind // 8, kind % 8] += n
        else:
            shapes[shape][kind] += n
    return EntityField(dict(shapes), follows)


def find_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """Adds ``personal_data``: start, end, kind and ``by_pattern`` of each span in the whole ``text``.

    Kinds are email, ip, card and phone. Places count code points, the end
    exclusive. Everything the patterns find stays; the field adds tokens that
    repeat or resemble it elsewhere in the document. Null and empty texts have
    no spans. All rows and columns are kept, but for a column personal_data.
    """
    keep_text_batches_small(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = "array<struct<start:int,end:int,kind:string,by_pattern:boolean>>"
    find = F.pandas_udf(lambda texts: pd.Series([shared.value.spans(t or "") for t in texts], dtype=object), kind)
    return docs.withColumn("personal_data", find("text"))


def mask(text: str, spans: list) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """The documents with the personal data in ``text`` replaced by its kind; null texts stay null."""
    keep_text_batches_small(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    hide = F.pandas_udf(
        lambda texts: texts.map(lambda t: mask(t, shared.value.spans(t)), na_action="ignore"), "string"
    )
    return docs.withColumn("text", hide("text"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """How many spans of a kind the patterns found."""
    return F.size(F.filter("personal_data", lambda s: s["by_pattern"] & (s["kind"] == kind)))
