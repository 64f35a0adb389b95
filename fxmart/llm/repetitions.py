"""Find stretches of a text that repeat themselves word by word, whatever their period, and collapse them.

A run is a stretch with a period: words that far apart are the same, at least
twice over, and no neighbouring word continues it. Every run of period p covers
two neighbouring points of a grid with spacing p, so it is enough to ask, for
all p and all points of their grids, how far the words agree from there in both
directions. ``CommonWords`` answers each of these questions in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import keep_text_batches_small

# For any two positions, some common step of less than SPACING takes both of them to sampled ones:
# the differences of COVER's members give every remainder.
SPACING = 16
COVER = (0, 1, 2, 5, 8)
LEAST_WORDS = 12
POINTS_AT_ONCE = 1_000_000


def _steps_to_samples() -> np.ndarray:
    steps = np.zeros((SPACING, SPACING), np.int64)
    for a in range(SPACING):
        for b in range(SPACING):
            steps[a, b] = next(d for d in range(SPACING) if (a + d) % SPACING in COVER and (b + d) % SPACING in COVER)
    return steps


STEPS = _steps_to_samples()


def agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, counted one by one and at most up to ``most``."""
    same = np.zeros(len(a), np.int64)
    going = np.flatnonzero(np.broadcast_to(most, len(a)) > 0)
    while len(going):
        going = going[words[a[going] + same[going]] == words[b[going] + same[going]]]
        same[going] += 1
        going = going[same[going] < (most if np.isscalar(most) else most[going])]
    return same


class CommonWords:
    """Tells how many words agree from any two different positions on, in constant time.

    ``words`` are numbers from 0, and the last one occurs nowhere else. Only the
    suffixes that start at sampled positions are sorted. Between two of them, the
    number of common words is the least one between neighbours in sorted order.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.at = np.flatnonzero(np.isin(np.arange(len(words)) % SPACING, COVER))
        self.number = np.full(len(words) + 1, len(self.at))
        self.number[self.at] = np.arange(len(self.at))
        levels = [(SPACING, self._first_ranks())]
        while levels[-1][1].max(initial=0) + 1 < len(self.at):
            length, ranks = levels[-1]
            after = np.append(ranks + 1, 0)[self.number[np.minimum(self.at + length, len(words))]]
            levels.append((2 * length, np.unique(ranks * (len(self.at) + 1) + after, return_inverse=True)[1]))
        self.place = levels[-1][1]
        order = np.argsort(self.place)
        self.least = [self._between(self.at[order[:-1]], self.at[order[1:]], levels[:-1])]
        while 2 << (len(self.least) - 1) < len(self.at):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _first_ranks(self) -> np.ndarray:
        """Ranks of the sampled suffixes by their first words, several of which make up one sort key."""
        bits = int(self.words.max(initial=0) + 1).bit_length()
        padded = np.concatenate([self.words + 1, np.zeros(SPACING, np.int64)])
        keys, per_key = [], 62 // bits
        for first in range(0, SPACING, per_key):
            key = np.zeros(len(self.at), np.int64)
            for i in range(first, min(first + per_key, SPACING)):
                key = (key << bits) | padded[self.at + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), np.int64)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    def _between(self, a: np.ndarray, b: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Common words of sampled suffixes, from the ranks of their first words, the longest first."""
        same = np.zeros(len(a), np.int64)
        for length, ranks in reversed(levels):
            ranked = np.append(ranks, -1)
            equal = ranked[self.number[a + same]] == ranked[self.number[b + same]]
            same[equal] += length
        return same + agreeing(self.words, a + same, b + same, SPACING)

    def count(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        step = STEPS[a % SPACING, b % SPACING]
        same = agreeing(self.words, a, b, step)
        far = np.flatnonzero(same == step)
        one, other = (self.place[self.number[x[far] + step[far]]] for x in (a, b))
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            mine = level == k
            table = self.least[k]
            same[far[mine]] += np.minimum(table[low[mine]], table[high[mine] - (1 << int(k))])
        return same


def grid_points(words: np.ndarray, reach: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points and periods, in parts, from where enough words agree for a run to be possible.

    ``reach[p - 1]`` is how many of the words lie in texts long enough for period p.
    """
    points, periods, held = [], [], 0
    for period, end in enumerate(reach.tolist(), 1):
        here = np.flatnonzero(words[: end - period : period] == words[period:end:period]) * period
        if len(here):
            points.append(here)
            periods.append(np.full(len(here), period))
            held += len(here)
        if held > POINTS_AT_ONCE or (held and period == len(reach)):
            point, period_of = np.concatenate(points), np.concatenate(periods)
            # A run of max(least, 2 p) words agrees with itself p words on in least / 2 places or more.
            need = least // 2
            ahead = agreeing(words, point, point + period_of, need)
            behind = agreeing(words[::-1], len(words) - point - period_of, len(words) - point, need)
            able = ahead + behind >= need
            yield point[able], period_of[able]
            points, periods, held = [], [], 0


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after another, the first of them the longest: words, starts, and the reach of each period.

    A number of its own stands before, between and after the texts, so no run crosses their ends.
    """
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(np.append(1, lengths + 1))
    words = np.empty(starts[-1], np.int64)
    top = max((int(t.max(initial=0)) for t in texts), default=0) + 1
    words[starts - 1] = top + np.arange(len(starts))
    for start, text in zip(starts, texts, strict=False):
        words[start : start + len(text)] = text
    long_enough = np.searchsorted(-lengths, -2 * np.arange(1, lengths.max(initial=0) // 2 + 1), "right")
    return words, starts, starts[long_enough]


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """All runs of ``least`` words or more in texts of numbered words: start, length and smallest period of each."""
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= least), key=lambda i: -len(texts[i]))
    if order:
        # Most texts repeat nothing. Only the others are sorted.
        words, starts, reach = joined([texts[i] for i in order])
        hits = [np.unique(np.searchsorted(starts, points, "right")) - 1 for points, _ in grid_points(words, reach, least)]
        order = [order[k] for k in np.unique(np.concatenate(hits))] if hits else []
    if not order:
        return found
    words, starts, reach = joined([texts[i] for i in order])
    ahead, behind = CommonWords(words), CommonWords(words[::-1].copy())
    places, periods = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for point, period in grid_points(words, reach, least):
        start = point - behind.count(len(words) - point, len(words) - point - period)
        length = point + period + ahead.count(point, point + period) - start
        held = length >= np.maximum(least, 2 * period)
        # Periods grow, so a run found again with a multiple of its period comes later and is left out.
        places, first = np.unique(np.append(places, (start * len(words) + length)[held]), return_index=True)
        periods = np.append(periods, period[held])[first]
    runs = np.column_stack([places // len(words), places % len(words), periods])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    edges = np.searchsorted(runs[:, 0], starts)
    for k, i in enumerate(order):
        found[i] = runs[edges[k] : edges[k + 1]] - [starts[k], 0, 0]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_repetitions(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Adds the ``runs`` of each whole ``text`` and the text with every run ``collapsed`` to one period.

    A run (start, length, period, counted in words from 0) repeats its first
    ``period`` words up to its end, twice or more over at least ``least_words``
    words; no word beside it continues it, and no shorter period does the same.
    Runs come by start, then period. Words are what ASCII white space separates,
    and collapsed texts have one space between them. Null and empty texts have no
    runs and collapse to an empty text. All rows and columns are kept; columns
    runs and collapsed of the input are replaced. An empty table stays empty.
    """
    keep_text_batches_small(docs.sparkSession)

    @F.pandas_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>")
    def search(texts: pd.Series) -> pd.DataFrame:
        split = [(text or b"").split() for text in texts]
        numbers, _ = pd.factorize(np.array([w for words in split for w in words] + [None], object)[:-1])
        ends = np.cumsum([len(words) for words in split])
        runs = find_runs(np.split(numbers.astype(np.int64), ends[:-1]), least_words)
        collapsed = [collapse(words, r) for words, r in zip(split, runs, strict=True)]
        return pd.DataFrame({"runs": [list(map(tuple, r.tolist())) for r in runs], "collapsed": collapsed})

    searched = docs.drop("runs", "collapsed").withColumn("_found", search(F.col("text").cast("binary")))
    return searched.select("*", "_found.runs", F.col("_found.collapsed").cast("string").alias("collapsed")).drop("_found")


def repetition_digests(found: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
