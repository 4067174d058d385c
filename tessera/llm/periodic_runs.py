"""Finding stretches of text that repeat with a period, such as looping model output or broken templates.

A run is a stretch of words in which words ``period`` apart are the same, four
periods long or longer. All runs are found with common extensions: how many words
from position i on equal those from position j on.

Common extensions come from a difference cover, a few residues whose differences
give every residue. Only suffixes that start at these residues are sorted, a
sample of under a third. For any i and j some distance below the modulus leads to
two sampled positions at once; the words up to there are compared one by one, and
the rest is the minimum of a range of the sorted sample's neighbouring overlaps,
which a sparse table gives in two steps.

For each period p, a run covers three points in a row of the grid 0, p, 2p, ..., so only
points with equal words are looked at, n/1 + n/2 + n/3 + ... in all. Texts are taken
together, the longest first, with a word of its own between two texts, so that the grids
of all texts are compared at once.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A difference cover: every residue of the modulus is a difference of two of these.
MODULUS, COVER = 13, (0, 1, 3, 9)
# Bytes of text whose runs are sought together, and at most one text more.
BLOCK_BYTES = 2_000_000
# Grid points that are looked at together.
BLOCK_POINTS = 400_000

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUNS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
    T.StructField("collapsed", T.StringType()),
])


def _steps_to_cover() -> np.ndarray:
    """For two residues the fewest steps that lead both into the cover."""
    inside = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    steps = np.zeros((MODULUS, MODULUS), np.int64)
    for a in range(MODULUS):
        for b in range(MODULUS):
            steps[a, b] = next(s for s in range(MODULUS) if inside[(a + s) % MODULUS] and inside[(b + s) % MODULUS])
    return steps


STEPS = _steps_to_cover()


class CommonExtensions:
    """Longest common extensions in an array of word numbers, the last of which occurs only once."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def equal_words(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from i and j on are equal, counted one by one up to ``most``."""
        length = np.zeros(len(i), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            at = length[going]
            going = going[self.words[i[going] + at] == self.words[j[going] + at]]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    @cached_property
    def sample(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Sorted sampled suffixes, the rank of each position, and the sparse table of neighbouring overlaps."""
        positions = np.flatnonzero(np.isin(np.arange(len(self.words)) % MODULUS, COVER))
        index = np.full(len(self.words) + MODULUS, len(positions))
        index[positions] = np.arange(len(positions))
        follower = index[positions + MODULUS]
        padded = np.concatenate([self.words + 1, np.zeros(MODULUS, self.words.dtype)])
        # Ranks by the first words, then by twice as many each time; suffixes that are told apart stay as they are.
        rank = np.zeros(len(positions) + 1, np.int64)
        rank[-1] = -1
        tied = np.arange(len(positions))
        for k in range(MODULUS):
            tied = _refine(rank, tied, padded[positions[tied] + k])
        levels, step = [rank.copy()], follower
        while len(tied):
            tied = _refine(rank, tied, rank[step[tied]])
            levels.append(rank.copy())
            step = np.append(step, len(positions))[step]
        order = np.empty(len(positions), np.int64)
        order[rank[:-1]] = np.arange(len(positions))
        # Overlaps of neighbours: as many words as the coarsest ranks that agree stand for, then the next finer.
        left, right, overlap = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            size = MODULUS << level
            same = np.flatnonzero(levels[level][left] == levels[level][right])
            overlap[same] += size
            left[same] = index[positions[left[same]] + size]
            right[same] = index[positions[right[same]] + size]
        overlap += self.equal_words(positions[left], positions[right], np.full(len(left), MODULUS))
        table = [overlap]
        while 2 << len(table) - 1 <= len(overlap):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return index, rank, table

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from each i and j on; i and j differ."""
        steps = STEPS[i % MODULUS, j % MODULUS]
        length = self.equal_words(i, j, steps)
        # A stretch that reaches the sample goes on by the smallest overlap between the two suffixes.
        on = np.flatnonzero(length == steps)
        differ = self.words[i[on] + steps[on]] != self.words[j[on] + steps[on]]
        on = on[~differ]
        if len(on):
            index, rank, table = self.sample
            a, b = rank[index[i[on] + steps[on]]], rank[index[j[on] + steps[on]]]
            first, last = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(last - first)[1] - 1
            more = np.empty(len(on), np.int64)
            for k in np.unique(level):
                here = level == k
                more[here] = np.minimum(table[k][first[here]], table[k][last[here] - (1 << k)])
            length[on] += more
        return length


def _refine(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order suffixes of equal rank by ``key``. Returns those that are still tied.

    The rank of a suffix is the number of suffixes that come before all of its equals.
    """
    if not len(tied):
        return tied
    order = np.lexsort((key, rank[tied]))
    tied, key = tied[order], key[order]
    group = rank[tied]
    at = np.arange(len(tied))
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    new_key = new_group | np.concatenate([[True], key[1:] != key[:-1]])
    group_start = np.maximum.accumulate(np.where(new_group, at, 0))
    key_start = np.maximum.accumulate(np.where(new_key, at, 0))
    rank[tied] = group + key_start - group_start
    alone = new_key & np.concatenate([new_key[1:], [True]])
    return tied[~alone]


def find_runs(words: np.ndarray, ends: np.ndarray, min_periods: int = 4, min_words: int = 6) -> np.ndarray:
    """Rows (start, end, period) of all runs, sorted by start, then period.

    ``words`` holds the word numbers of several texts, the longest text first, each closed
    by a number that occurs only once; ``ends`` has the positions of these.
    """
    extensions, found, waiting, count = CommonExtensions(words), [], [], 0
    lengths = np.diff(ends, prepend=-1) - 1
    # The end of the last text that is long enough for a run of each period.
    longest = int(lengths[0]) // min_periods if len(lengths) else 0
    texts = np.searchsorted(-lengths, -np.maximum(min_words, min_periods * np.arange(1, longest + 1)), side="right")
    for period in range(1, longest + 1):
        if not texts[period - 1]:
            continue
        grid = words[: ends[texts[period - 1] - 1] + 1 : period]
        same = grid[1:] == grid[:-1]
        points = np.flatnonzero(same[1:] & same[:-1]) * period
        for part in np.array_split(points, len(points) // BLOCK_POINTS + 1):
            waiting.append((part, np.full(len(part), period)))
            count += len(part)
            if count > BLOCK_POINTS:
                found.append(_runs_at(extensions, *map(np.concatenate, zip(*waiting)), min_periods, min_words))
                waiting, count = [], 0
    if count:
        found.append(_runs_at(extensions, *map(np.concatenate, zip(*waiting)), min_periods, min_words))
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.concatenate(found)
    # A run has also the multiples of its period; the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_at(
    extensions: CommonExtensions, points: np.ndarray, period: np.ndarray, min_periods: int, min_words: int
) -> np.ndarray:
    """Runs (start, end, period) whose first grid point is among ``points``."""
    forward = extensions.of(points, points + period)
    # From its first grid point on, a run has at least all but one period left.
    enough = forward > (min_periods - 2) * period
    points, period, forward = points[enough], period[enough], forward[enough]
    before = np.maximum(points - period, 0)
    first = (points < period) | (extensions.of(before, before + period) < period)
    points, period, forward = points[first], period[first], forward[first]
    # The start is the first position from which the period holds up to the grid point.
    low, high = np.maximum(points - period + 1, 0), points.copy()
    while (low < high).any():
        middle = (low + high) // 2
        holds = extensions.of(middle, middle + period) >= points - middle
        high = np.where(holds, middle, high)
        low = np.where(holds, low, np.minimum(middle + 1, high))
    end = points + period + forward
    long_enough = end - low >= np.maximum(min_words, min_periods * period)
    return np.stack([low, end, period], axis=1)[long_enough]


def _word_numbers(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts, a number for each, and how many words each text has."""
    split = pc.ascii_split_whitespace(texts)
    words, counts = split.flatten(), pc.list_value_length(split).to_numpy()
    # White space at the ends of a text leaves empty words there.
    real = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    ends = np.cumsum(counts)
    words = words.filter(pa.array(real))
    return words, words.dictionary_encode().indices.to_numpy(), before[ends] - before[ends - counts]


def _runs_of_texts(texts: pa.Array, min_periods: int, min_words: int) -> pa.StructArray:
    words, numbers, counts = _word_numbers(texts)
    starts = np.cumsum(counts) - counts
    # Lay the texts out by length, each closed by a number of its own.
    order = np.argsort(-counts, kind="stable")
    ends = np.cumsum(counts[order] + 1) - 1
    laid = np.empty(len(numbers) + len(counts), np.int64)
    laid[ends] = len(numbers) + np.arange(len(counts))
    new_start = np.empty(len(counts), np.int64)
    new_start[order] = ends - counts[order]
    shift = np.repeat(new_start - starts, counts)
    laid[np.arange(len(numbers)) + shift] = numbers
    runs = find_runs(laid, ends, min_periods, min_words)
    owner = order[np.searchsorted(ends, runs[:, 0])]
    start = runs[:, 0] - new_start[owner]
    length, period = runs[:, 1] - runs[:, 0], runs[:, 2]
    by_text = np.argsort(owner, kind="stable")
    owner, start, length, period = owner[by_text], start[by_text], length[by_text], period[by_text]
    # All words of a run but its first period are dropped.
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, starts[owner] + start + period, 1)
    np.add.at(change, starts[owner] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    offsets = np.append(kept_before[starts], kept_before[-1]).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept))), " ")
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], names=RUN.names)
    run_offsets = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(run_offsets, rows), collapsed], names=RUNS.names
    )


def find_periodic_runs(docs: DataFrame, text: str = "text", min_periods: int = 4, min_words: int = 6) -> DataFrame:
    """``docs`` with the struct ``repeats``: n_words, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space. ``runs`` lists start (a word number
    from 0), length and smallest period of every stretch of at least ``min_periods``
    periods and ``min_words`` words that can't be extended. ``collapsed`` is the text with
    one period left of each run, its words joined by single spaces.

    A NULL or empty text has no words, no runs and an empty ``collapsed``. Very long texts are
    taken whole, by themselves; time grows with n log n of their words. Repeated rows get equal
    results. An input column named repeats is replaced.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods can lie between grid points")

    @F.arrow_udf(RUNS)
    def runs_of(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.string()), "")
        before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(before)) + 1), len(texts)]
        return pa.concat_arrays(_runs_of_texts(texts[a:b], min_periods, min_words) for a, b in zip(edges, edges[1:]))

    return docs.withColumn("repeats", runs_of(F.col(text)))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): how many runs it has, the longest one, and digests of all runs and of the text left.

    Of equally long runs the first counts, then the one with the smallest period. Without a run
    its columns are NULL.
    """
    runs, best = F.col("repeats.runs"), F.col("best")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    # The largest struct is the longest run with the smallest start and period.
    order = F.transform(runs, lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")
    ))
    return find_periodic_runs(docs).withColumn("best", F.array_max(order)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-best["start"]).alias("start"), best["length"].alias("length"),
        (-best["period"]).alias("period"), F.floor(1000 * best["length"] / -best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    )
