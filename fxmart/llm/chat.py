"""Format conversations for training, and prove by parsing that the format loses nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>[INST:", "</s>"
HEADER_END = "]\n"
# Escapes of the characters that control strings are made of; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("[", "\\k"), ("]", "\\j"))


def escape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def render(turns: Column) -> Column:
    """One string per conversation: for each turn ``<s>[INST:role]``, a line break, the text and ``</s>``."""
    return F.array_join(
        F.transform(
            turns, lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(HEADER_END), t["text"], F.lit(CLOSE))
        ),
        "",
    )


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: role, text, and the lengths of its mark-up and text as formatted.

    The grammar is deterministic: a turn ends at the first closing mark, and
    its role at the first end of a header.
    """

    def read(piece: Column) -> Column:
        head = F.instr(piece, HEADER_END)
        text = F.substring(piece, head + len(HEADER_END), F.length(piece))
        return F.struct(
            unescape(F.substring(piece, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)).alias("role"),
            unescape(text).alias("text"),
            (head + len(HEADER_END) - 1).alias("markup"),
            F.length(text).alias("length"),
        )

    pieces = F.split(formatted, r"\Q</s>\E", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def said(turns: Column) -> Column:
    """Role and text alone."""
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text): ``formatted`` and the ``turns`` read back from it.

    Turns follow their number, those without one first; equal numbers are
    ordered by role and text, and repeated rows stay repeated. Null roles and
    texts count as empty. Texts are first rendered as they are. Where a text
    holds a control string, or parsing the result doesn't give back the same
    turns, every text of that conversation is escaped, and the result is
    parsed again; a conversation that still differs fails the job. ``turns``
    gives the length of each turn's opening mark-up and text in ``formatted``
    (a closing mark follows), so a loss mask is the texts of the assistant's
    turns. An empty table gives an empty table.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("source"))
    first = source.withColumn("formatted", render(F.col("source")))
    escaped = F.transform(
        "source", lambda t: F.struct(t["role"].alias("role"), escape(t["text"]).alias("text"))
    )
    controls = F.exists("source", lambda t: t["text"].contains(OPEN) | t["text"].contains(CLOSE))
    differs = controls | (said(parse(F.col("formatted"))) != said(F.col("source")))
    second = first.withColumn("formatted", F.when(differs, render(escaped)).otherwise(F.col("formatted")))
    read = second.withColumn("turns", parse(F.col("formatted")))
    lost = F.raise_error(F.concat(F.lit("conversation isn't read back as it was: "), F.col("conv_id").cast("string")))
    checked = F.when(said(F.col("turns")) == said(F.col("source")), F.col("turns")).otherwise(lost)
    return read.select("conv_id", "formatted", checked.alias("turns"))


def round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations give back: their turns, and the text that the loss mask covers."""
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), ""
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length(masked).cast("long").alias("loss_chars"),
        F.sha2(masked, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
