"""Find words that repeat with a period, such as looping generated text or copied menus.

A run is a longest stretch of words in which every word equals the one a period
before it. The runs of a text come from its suffix array with longest common
prefixes (an enhanced suffix array), without a suffix tree: where the suffixes
``i`` and ``i + p`` part after exactly ``p`` words, a square of two equal halves
of ``p`` words ends a run. Of the two sides that meet at a common prefix only
the smaller one is walked, so a text of n words takes O(n log n) steps. Each
square is then rotated to the left as far as the words allow, which gives the
whole run.

The suffix arrays of many short texts are built together in one numpy pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has so many words and so many periods at least.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Texts are searched together up to so many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 18

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """All words as numbers, one text after the other; texts share no number, so no repeat spans two of them."""
    numbers, used = [], 0
    for words in texts:
        index = {word: number for number, word in enumerate(dict.fromkeys(words), used)}
        numbers.append(np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words)))
        used += len(index)
    return np.concatenate(numbers) if numbers else np.empty(0, np.int64)


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, where its group of equal ones begins."""
    first = np.r_[True, keys[1:] != keys[:-1]]
    return np.flatnonzero(first)[np.cumsum(first) - 1]


def suffix_ranks(numbers: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all differ.

    The last array is the inverse suffix array. Every array has one more entry, -1, for the empty suffix.
    """
    n = len(numbers)
    order = np.argsort(numbers)
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = _group_starts(numbers[order])
    levels, step = [rank], 1
    tied = order
    while True:
        # Suffixes whose rank no other one shares are in place.
        counts = np.bincount(rank[tied], minlength=n) if len(tied) else rank[:0]
        tied = tied[counts[rank[tied]] > 1] if len(tied) else tied
        if not len(tied):
            return levels
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + step, n)] + 1
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        old = rank[tied]
        rank = rank.copy()
        rank[tied] = old + _group_starts(key) - _group_starts(old)
        levels.append(rank)
        step *= 2


def common_prefixes(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Words that each suffix, in sorted order, shares with the one before it (0 for the first)."""
    shared = np.zeros(len(suffixes), np.int64)
    begins = levels[0][suffixes]
    alike = np.flatnonzero(begins[1:] == begins[:-1]) + 1
    before, after = suffixes[alike - 1].copy(), suffixes[alike].copy()
    for level in reversed(range(len(levels) - 1)):
        step = (levels[level][before] == levels[level][after]).astype(np.int64) << level
        before += step
        after += step
    shared[alike] = after - suffixes[alike]
    return shared


def _meeting_sides(shared: np.ndarray) -> np.ndarray:
    """Rows (from, middle, to): the suffixes from..middle-1 and middle..to-1 share just ``shared[middle]`` words."""
    inner = shared > 0
    needed = np.flatnonzero(inner | np.r_[inner[1:], False] | np.r_[False, inner[:-1]])
    sides, open_ones = [], []
    depths = shared[needed].tolist()
    for place, depth in zip(needed.tolist(), depths):
        while open_ones and open_ones[-1][1] >= depth:
            middle, its_depth, begin = open_ones.pop()
            if its_depth:
                sides.append((begin, middle, place))
        open_ones.append((place, depth, open_ones[-1][0] if open_ones else place))
    end = len(shared)
    sides.extend((begin, middle, end) for middle, depth, begin in open_ones if depth)
    return np.array(sides, np.int64).reshape(-1, 3)


def _squares(rank: np.ndarray, suffixes: np.ndarray, shared: np.ndarray, at_once: int) -> Iterator[np.ndarray]:
    """Rows (start, period) of squares that can't move one word to the right."""
    begin, middle, end = _meeting_sides(shared).T
    left = middle - begin <= end - middle
    walked, size = np.where(left, begin, middle), np.minimum(middle - begin, end - middle)
    low, high = np.where(left, middle, begin), np.where(left, end, middle)
    total = np.cumsum(size)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, at_once), side="left")
    for a, b in zip(cuts, [*cuts[1:], len(size)]):
        count = size[a:b]
        side = np.repeat(np.arange(a, b), count)
        offset = np.arange(len(side)) - np.repeat(np.cumsum(count) - count, count)
        start, period = suffixes[walked[side] + offset], shared[middle[side]]
        for other in (start + period, start - period):
            inside = (other >= 0) & (other < len(suffixes))
            met = rank[np.where(inside, other, 0)]
            found = inside & (met >= low[side]) & (met < high[side])
            yield np.stack([np.minimum(start, other)[found], period[found]], axis=1)


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
              ) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of every text, by start, then period; ``min_periods`` is 2 or more."""
    numbers = _word_numbers(texts)
    if not len(numbers):
        return [[] for _ in texts]
    levels = suffix_ranks(numbers)
    rank = levels[-1][:-1]
    suffixes = np.empty(len(rank), np.int64)
    suffixes[rank] = np.arange(len(rank))
    squares = np.concatenate([np.empty((0, 2), np.int64), *_squares(
        rank, suffixes, common_prefixes(levels, suffixes), 4 * WORDS_AT_ONCE)])
    start, period = squares.T
    end = start + 2 * period
    for level in reversed(range(len(levels) - 1)):
        back = np.maximum(start - (1 << level), 0)
        same = (start >= 1 << level) & (levels[level][back] == levels[level][back + period])
        start = np.where(same, back, start)
    long = end - start >= np.maximum(min_words, min_periods * period)
    start, end, period = start[long], end[long], period[long]
    # A stretch is also found by multiples of its smallest period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    borders = np.cumsum([0, *map(len, texts)])
    found = np.stack([start, end - start, period], axis=1)[order]
    cuts = np.searchsorted(found[:, 0], borders)
    return [[(a - int(border), n, p) for a, n, p in found[first:last].tolist()]
            for border, first, last in zip(borders, cuts, cuts[1:])]


def without_repetition(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats after its first period."""
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return [word for word, dropped in zip(words, gone.tolist()) if not dropped] if runs else words


def _portions(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of ``WORDS_AT_ONCE`` words or one longer text."""
    portion, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if portion and size + len(words) > WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(words)
        size += len(words)
    yield portion


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """All rows and columns of ``docs`` plus ``runs`` and ``collapsed``; older columns of these names are replaced.

    ``runs``: start (word number from 0), length and smallest period of every stretch that repeats at least
    ``min_periods`` times and holds at least ``min_words`` words, by start, then period. ``collapsed``: the words,
    joined by blanks, without the repetitions. Words are parted by ASCII white space. Null and empty texts have no
    runs and an empty ``collapsed``; equal texts get equal results.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def searched(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for portion in _portions(texts.cast(pa.binary()).to_pylist()):
            for words, found in zip(portion, find_runs(portion, min_words, min_periods)):
                runs.append([{"start": a, "length": n, "period": p} for a, n, p in found])
                collapsed.append(b" ".join(without_repetition(words, found)))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays(
            [pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*columns).alias("row"), searched.asNondeterministic()("text").alias("found"))
    return rows.select("row.*", "found.runs", "found.collapsed")


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: its number of runs, the run with most periods, and digests for comparing results.

    Of runs with equally many periods the first counts, then the one with the smaller period. Rows without a run
    have nulls there. The digests are those of the list of runs (``start,length,period`` lines) and of ``collapsed``.
    """
    def before(a, b):
        more = b.length * a.period - a.length * b.period
        return F.when(more != 0, F.signum(more)).otherwise(
            F.signum(F.when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period))).cast("int")

    best = F.get(F.array_sort("runs", before), 0)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
             F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
