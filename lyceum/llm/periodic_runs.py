"""Stretches of words that repeat themselves, as in "yes no yes no yes no yes no".

The suffixes of a text that share their first words form classes.  Going down
from the longest shared beginning, classes are united as in Kruskal's algorithm,
each kept as an ordered set of positions.  When two positions become neighbours
in a set and lie no further apart than their suffixes agree, the words from the
first one on repeat with that distance as period: a seed of a run.  Seeds with
the same period and end belong to one run, which starts at the first of them.

Suffixes are sorted by doubling, many texts at a time, and only for texts in
which some beginning of the least useful length occurs twice.  Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.llm.texts import mix, span_hashes, text_blocks, text_bytes, word_spans

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def least_overlap(min_length: int, min_repeats: int) -> int:
    """Fewest words that the suffixes one period apart at the start of a run agree in."""
    return min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))


def repeating_texts(words: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The texts in which some ``size`` neighbouring words occur twice; ``owner`` is the text of each word."""
    n = len(words) - size + 1
    if n < 2:
        return np.zeros(0, np.int64)
    grams = mix(owner[:n].astype(np.uint64) + np.uint64(1))
    for i in range(size):
        grams = mix(grams + words[i:i + n])
    inside = np.flatnonzero(owner[:n] == owner[size - 1:])
    order = inside[np.argsort(grams[inside])]
    return np.unique(owner[order[1:][grams[order[1:]] == grams[order[:-1]]]])


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in order, and for each power of two the rank of every position's next so many words.

    Ranks are equal where those words are equal.  One more rank stands for the end.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ranks, span, active = [], 1, order
    key, base = words[order], np.zeros(n, np.int64)
    rank = np.full(n + 1, -1, np.int64)
    while True:
        # ``active`` holds the suffixes not told apart so far, sorted by ``key``; ``base`` is the rank of their old group.
        fresh = np.ones(len(active), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (base[1:] != base[:-1])
        place = np.arange(len(active))
        group = np.maximum.accumulate(np.where(np.diff(base, prepend=-1) != 0, place, 0))
        first = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[active] = base + first - group
        ranks.append(rank.astype(np.int32) if n < 1 << 31 else rank.copy())
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        active = active[shared]
        if not len(active):
            return np.argsort(rank[:n], kind="stable"), ranks
        base, key = rank[active], rank[np.minimum(active + span, n)]
        order = np.argsort(base * (n + 2) + key + 1, kind="stable")
        active, base, key = active[order], base[order], key[order]
        span *= 2


def common_words(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share from their starts on."""
    shared, end = np.zeros(len(a), np.int64), len(ranks[0]) - 1
    for power in reversed(range(len(ranks))):
        rank = ranks[power]
        shared += (rank[np.minimum(a + shared, end)] == rank[np.minimum(b + shared, end)]).astype(np.int64) << power
    return shared


def seed_runs(a: list[int], b: list[int], shared: list[int]) -> list[tuple[int, int, int]]:
    """(period, end, start) of each seed, from neighbouring suffixes in descending order of their shared words."""
    home: dict[int, list[int]] = {}
    seeds = []
    for x, y, common in zip(a, b, shared):
        large, small = home.get(x) or home.setdefault(x, [x]), home.get(y) or home.setdefault(y, [y])
        if len(large) < len(small):
            large, small = small, large
        last = -1
        for at, following in zip(small, small[1:] + [1 << 62]):
            k = bisect_left(large, at)
            # Neighbours that come from the same set have met before.
            if k and last < large[k - 1] and at - large[k - 1] <= common:
                seeds.append((at - large[k - 1], at + common, large[k - 1]))
            if k < len(large) and large[k] < following and large[k] - at <= common:
                seeds.append((large[k] - at, large[k] + common, at))
            large.insert(k, at)
            home[at], last = large, at
    return seeds


def runs_in_words(words: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period; ``words`` are hashes."""
    least = least_overlap(min_length, min_repeats)
    order, ranks = sort_suffixes(words)
    # Neighbours that differ in the largest power of two of words below ``least`` need no closer look.
    rank = ranks[min(least.bit_length() - 1, len(ranks) - 1)]
    near = np.flatnonzero(rank[order[:-1]] == rank[order[1:]])
    a, b = order[near], order[near + 1]
    shared = common_words(a, b, ranks)
    down = np.argsort(-shared, kind="stable")
    down = down[shared[down] >= least]
    seeds = np.array(seed_runs(a[down].tolist(), b[down].tolist(), shared[down].tolist()), np.int64).reshape(-1, 3)
    period, end, start = seeds[np.lexsort(seeds.T[::-1])].T
    first = (np.diff(period, prepend=0) != 0) | (np.diff(end, prepend=-1) != 0)
    period, start, length = period[first], start[first], (end - start)[first]
    long = length >= np.maximum(min_length, min_repeats * period)
    runs = np.stack([start, length, period], axis=1)[long]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its id, the runs in its text, and the text with each run cut to its first period.

    A run has at least ``min_length`` words and ``min_repeats`` (2 or more) times
    its smallest period, and no neighbouring word continues it.  ``runs`` holds
    its first word (from 0), length and period, by start and period.  The words of
    ``collapsed`` are joined by one space.  A null or empty text has no runs and
    collapses to an empty one; repeated rows and ids each give their own row.
    A text is worked on as a whole, by one task, with some 100 bytes of memory a word.
    """
    if min_length < 2 or min_repeats < 2:
        raise ValueError("a run has at least two words and two periods")
    least = least_overlap(min_length, min_repeats)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, firsts = word_spans(data, offsets)
            words, owner = span_hashes(data, starts, ends), np.repeat(np.arange(batch.num_rows), np.diff(firsts))
            busy = repeating_texts(words, owner, least)
            chosen = np.flatnonzero(np.isin(owner, busy))
            # Words of different texts differ, so no run or shared beginning reaches over an end.
            own = mix(words[chosen] + mix(owner[chosen].astype(np.uint64) + np.uint64(1)))
            runs = runs_in_words(own, min_length, min_repeats) if len(busy) else np.zeros((0, 3), np.int64)
            repeated = np.zeros(len(words) + 1, np.int64)
            runs[:, 0] = chosen[runs[:, 0]]
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
            keep, of = np.cumsum(repeated) == 0, owner[runs[:, 0]]
            raw, collapsed = data.tobytes(), []
            changed = set(of.tolist())
            for i in range(batch.num_rows):
                text = raw[offsets[i]:offsets[i + 1]].split()
                if i in changed:
                    text = [w for w, kept in zip(text, keep[firsts[i]:firsts[i + 1]].tolist()) if kept]
                collapsed.append(b" ".join(text))
            fields = [pa.array(runs[:, 0] - firsts[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)), pa.int32()),
                                             pa.StructArray.from_arrays(fields, fields=list(_RUN_TYPE)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             [id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        apply, f"`{id_col}` {kind}, runs {_RUNS}, collapsed string")
