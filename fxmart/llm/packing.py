"""Best-fit packing of pieces into fixed-length sequences, certified by lower bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize

GROUP_ROWS = 50_000
MAX_ROUNDS = 4


def sequence_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest bound that two families of dual-feasible functions give. One
    counts pieces above ``capacity - cut`` as whole sequences and ignores those
    below ``cut``; the other rounds each piece down to a share of 1/k.
    """
    if not len(lengths):
        return 0
    sizes = np.sort(lengths.astype(np.int64))
    sums = np.concatenate([[0], np.cumsum(sizes)])
    half = capacity // 2
    cuts = np.unique(np.concatenate([[0], sizes[sizes <= half], np.minimum(half, capacity + 1 - sizes[sizes > half])]))
    low = np.searchsorted(sizes, cuts, "left")
    high = np.maximum(low, np.searchsorted(sizes, capacity - cuts, "right"))
    best = int((len(sizes) - high + -(-(sums[high] - sums[low]) // capacity)).max())
    for k in range(2, 21):
        scaled = sizes * (k + 1)
        exact = scaled % capacity == 0
        # In units of capacity * k: a piece that is a whole multiple of 1/(k+1) keeps its size.
        total = int((sizes[exact] * k).sum() + (scaled[~exact] // capacity * capacity).sum())
        best = max(best, -(-total // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the room left in each sequence.

    Longest first, each piece goes to the fullest sequence that still has room.
    A bit set of the rooms in use finds it without scanning the sequences.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - room
        left = room - size
        if not by_room[left]:
            rooms |= 1 << left
        by_room[left].append(number)
    room_left = np.zeros(used, np.int64)
    for room, numbers in enumerate(by_room):
        room_left[numbers] = room
    return sequence, offset, room_left


def _pack_groups(items: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each group on its own; ``open`` marks rows worth exchanging with other groups.

    A group that meets its bound offers only its emptiest sequence; one with a
    gap offers every sequence that isn't full.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        if len(room) > sequence_bound(lengths, capacity):
            open_ = room > 0
        else:
            open_ = np.arange(len(room)) == room.argmax()
        group = int(rows["group"].iloc[0])
        rows["sequence_id"] = (turn << 58) + (group << 32) + sequence
        rows["offset"] = offset
        rows["open"] = open_[sequence]
        return rows.drop(columns="group")

    kept = items.select("row_id", "length")
    dealt = kept.withColumn("group", F.pmod(F.xxhash64("row_id", F.lit(turn)), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, "row_id long, length long, sequence_id long, offset long, open boolean"
    )


def _sequences(placed: DataFrame) -> int:
    """Sequences in use: each has one piece at its start."""
    return placed.where("offset = 0").count()


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity``: adds sequence_id and offset.

    ``pieces`` has a ``length`` from 1 to ``capacity`` for each row; its other
    columns are carried along. Rows are dealt into groups of about
    ``group_rows``, each packed by best-fit decreasing and held against a lower
    bound. Groups exchange the documents of sequences that could still be
    improved and pack those again, while that saves sequences. Offsets have no
    gaps. Repeated rows are separate pieces; an empty table stays empty. The
    columns sequence_id and offset of the input, if any, are replaced.
    """
    carried = [c for c in pieces.columns if c not in ("sequence_id", "offset", "row_id")]
    items = materialize(pieces.select(*carried, F.monotonically_increasing_id().alias("row_id")), "pieces")
    whole = items.where(F.col("length") == capacity).select(
        "row_id", (-1 - F.col("row_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = items.where(F.col("length") < capacity)
    n_rows, placed = rest.count(), []
    for turn in range(MAX_ROUNDS):
        groups = max(1, math.ceil(n_rows / group_rows))
        packed = materialize(_pack_groups(rest, groups, turn, capacity), "packed")
        if turn:
            if _sequences(packed) >= _sequences(rest):
                placed.append(rest)
                break
        if groups == 1 or turn == MAX_ROUNDS - 1:
            placed.append(packed)
            break
        placed.append(packed.where("not open"))
        rest = packed.where("open")
        n_rows = rest.count()
    found = whole
    for part in placed:
        found = found.unionByName(part.select("row_id", "sequence_id", "offset"))
    return items.join(found, "row_id").select(*carried, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and the joined ``ids`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
