"""Passages that occur more than once, found by merging sorted runs of suffixes.

A string of LENGTH bytes is repeated if it starts at another place too.  Only
some suffixes need sorting.  Each string looks at its first WINDOW places and
picks the one with the smallest hash of eight bytes as its anchor.  Equal
strings pick anchors at equal distances, and all strings of an anchor contain
the CORE bytes after it.  A first pass over the core hashes leaves out anchors
whose core is certainly unique.

The other anchors' suffixes are sorted: core hash first, then the bytes to the
left and right in which strings of one anchor can differ.  Tasks send sorted
runs in which a key only keeps what follows the prefix shared with the key
before (front coding).  A loser tree merges the runs of each key range and
compares two keys only behind the prefix that they are known to share.
Neighbours with a common core are then settled exactly, distance by distance.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.llm.exact_dedup import repeated_slots
from lyceum.llm.texts import SMALL_BLOCK, mix, span_hashes, text_blocks, text_bytes

LENGTH, WINDOW = 400, 64
SIDE = WINDOW - 1
CORE = LENGTH - SIDE
KEY = 8 + 2 * SIDE
RUN, SPANS = 60_000, 100_000
OUTSIDE = 0xFF  # fills up keys where a text begins or ends; UTF-8 never uses it


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor places, the first and last string start that picked each, and the core hashes."""
    gram = np.concatenate([data, np.zeros(8 + WINDOW, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        gram = gram[:-size] << np.uint64(8 * size) | gram[size:]
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    least = mix(gram) >> np.uint64(31) << np.uint64(31) | np.arange(len(gram), dtype=np.uint64)
    for size in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-size], least[size:])
    whole = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole[:-1]) > 0)
    picked = (least[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(picked, prepend=-1))
    place, first = picked[new], starts[new]
    last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else first
    return place, first, last, span_hashes(data, place, place + CORE)


def _keys(data: np.ndarray, offsets: np.ndarray, place: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Sort keys, one row of KEY bytes per anchor."""
    text = np.searchsorted(offsets, place, "right") - 1
    reach = np.concatenate([np.arange(-SIDE, 0), np.arange(CORE, LENGTH)]).astype(np.int32)
    at = place.astype(np.int32)[:, None] + reach
    inside = (at >= offsets[text][:, None]) & (at < offsets[text + 1][:, None])
    sides = np.where(inside, data[np.where(inside, at, 0)], OUTSIDE).astype(np.uint8)
    return np.concatenate([core.astype(">u8").view(np.uint8).reshape(-1, 8), sides], axis=1)


def front_code(keys: list[bytes]) -> tuple[bytes, bytes]:
    """Shared prefix lengths and remaining bytes of sorted keys of equal length."""
    table = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1)
    differ = table[1:] != table[:-1]
    shared = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1])])
    return shared.astype(np.uint8).tobytes(), table[np.arange(table.shape[1]) >= shared[:, None]].tobytes()


def read_run(shared: bytes, rest: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """Undo front coding: each key with the length of the prefix it shares with the one before."""
    key, at = b"", 0
    for common in shared:
        if common < size:
            key = key[:common] + rest[at:at + size - common]
            at += size - common
        yield common, key


def read_refs(packed: bytes, step: int = 1000) -> Iterator[list[int]]:
    """The four numbers of each key of a run; only ``step`` keys' are Python objects at a time."""
    table = np.frombuffer(packed, np.int64).reshape(-1, 4)
    for at in range(0, len(table), step):
        yield from table[at:at + step].tolist()


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: (prefix shared with the key before, key, run number), in key order.

    Every waiting key knows the prefix it shares with the last key given out.
    Of two keys the one that shares more comes first; only equal lengths make
    the tree look at bytes, and only behind that prefix.
    """
    k, done = len(runs), (-1, b"")
    heads = [next(run, done) for run in runs]
    tree = [-1] * k

    def play(leaf: int) -> None:
        node, winner = (leaf + k) // 2, leaf
        while node:
            other = tree[node]
            if other < 0:  # still filling the tree: wait here for the opponent
                tree[node] = winner
                return
            (a, x), (b, y) = heads[winner], heads[other]
            if a == b and a >= 0 and x != y:
                low, high = x[a:], y[a:]
                if high < low:
                    winner, other = other, winner
                difference = int.from_bytes(low) ^ int.from_bytes(high)
                loser = heads[other][1]
                heads[other] = (len(loser) - (difference.bit_length() + 7) // 8, loser)
            elif a == b and a >= 0:
                heads[other] = (len(y), y)
            elif b > a:
                winner, other = other, winner
            tree[node] = other
            node //= 2
        tree[0] = winner

    for leaf in range(k):
        play(leaf)
    while k and heads[tree[0]][0] >= 0:
        winner = tree[0]
        yield *heads[winner], winner
        heads[winner] = next(runs[winner], done)
        play(winner)


def _repeated_distances(group: list[tuple[bytes, int, int, int]]) -> list[int]:
    """For anchors with a common core (key, copies, nearest, farthest string start): bit d is set if the string d before repeats."""
    seen: Counter = Counter()
    for key, copies, near, far in group:
        for d in range(near, far + 1):
            seen[d, key[8 + SIDE - d:8 + 2 * SIDE - d]] += copies
    return [sum(1 << d for d in range(near, far + 1) if seen[d, key[8 + SIDE - d:8 + 2 * SIDE - d]] > 1)
            for key, _, near, far in group]


def _settle(group: list[tuple[bytes, list[tuple[int, int, int, int]]]]) -> Iterator[tuple[int, int, int]]:
    """(text id, begin, end) of repeated bytes for anchors with a common core, given by distinct key."""
    # Equal keys have equal surroundings and so equal strings; copies need no look at single distances.
    bits = _repeated_distances([(key, len(refs), refs[0][2], refs[0][3]) for key, refs in group]) if len(group) > 1 else None
    for i, (_, refs) in enumerate(group):
        for text, place, near, far in refs:
            mask = bits[i] if bits else (1 << far + 1) - (1 << near) if len(refs) > 1 else 0
            while mask:
                low = (mask & -mask).bit_length() - 1
                run = (~(mask >> low) & (mask >> low) + 1).bit_length() - 1
                yield text, place - low - run + 1, place - low + LENGTH
                mask = mask >> low + run << low + run


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Columns id, begin, end: byte spans of ``rows`` (id, text) covered by repeated strings; spans may overlap."""
    spark = rows.sparkSession
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << max(3, (size >> 24).bit_length())

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", SMALL_BLOCK):
            core = anchors(*text_bytes(batch.column("text")))[3]
            yield pa.RecordBatch.from_arrays([pa.array([core.tobytes()], pa.binary())], ["digest"])

    bitmap, slots = repeated_slots(rows.select("text"), size // (WINDOW // 2), digest_bytes=8, read=cores)
    shared = spark.sparkContext.broadcast(bitmap)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        refs: list[np.ndarray] = []

        def run() -> pa.RecordBatch:
            order = sorted(range(len(keys)), key=keys.__getitem__)
            ref, ordered = np.concatenate(refs)[order], [keys[i] for i in order]
            part = np.array([int.from_bytes(k[:4]) for k in ordered]) >> 33 - ranges.bit_length()
            cuts = np.searchsorted(part, np.arange(ranges + 1))
            out = [(p, *front_code(ordered[a:b]), ref[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            keys.clear()
            refs.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 3])],
                                              ["part", "shared", "rest", "refs"])

        for batch in text_blocks(batches, "text", SMALL_BLOCK):
            data, offsets = text_bytes(batch.column("text"))
            place, first, last, core = anchors(data, offsets)
            at = core.view("<u4").reshape(-1, 2) & np.uint32(slots - 1)
            maybe = ((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
            place, first, last, core = place[maybe], first[maybe], last[maybe], core[maybe]
            flat = _keys(data, offsets, place, core).tobytes()
            keys.extend(flat[i:i + KEY] for i in range(0, len(flat), KEY))
            text = np.searchsorted(offsets, first, "right") - 1
            ids = batch.column("id").to_numpy()
            refs.append(np.stack([ids[text], place - offsets[text], place - last, place - first], axis=1))
            if len(keys) > RUN:
                yield run()
        if keys:
            yield run()

    def merge(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = [row for frame in frames for row in frame.itertuples()]
        refs = [read_refs(row.refs) for row in runs]
        group: list = []
        spans: list = []
        for common, suffix, run in merge_runs([read_run(row.shared, row.rest, KEY) for row in runs]):
            if common < 8:
                spans.extend(_settle(group))
                group = []
                if len(spans) > SPANS:
                    yield pd.DataFrame(spans, columns=["id", "begin", "end"])
                    spans = []
            if common < KEY or not group:
                group.append((suffix, []))
            group[-1][1].append(next(refs[run]))
        spans.extend(_settle(group))
        yield pd.DataFrame(spans, columns=["id", "begin", "end"], dtype="int64")

    return (rows.mapInArrow(sort, "part int, shared binary, rest binary, refs binary").groupBy("part")
            .applyInPandas(merge, "id long, begin long, end long"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the bytes that remain).

    Every byte that lies in a string of LENGTH bytes which also starts anywhere
    else is removed, in all places.  Ids must be unique, but for repeated rows.
    Null texts count as empty; rows without an id are left whole.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = (repeated_spans(rows.where("id is not null")).groupBy("id")
             .agg(F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", SMALL_BLOCK):
            out = []
            for text, begin, end in zip(*(batch.column(c).to_pylist() for c in ("text", "begin", "end"))):
                raw = (text or "").encode()
                if begin:
                    cover = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(cover, begin, 1)
                    np.add.at(cover, end, -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                else:
                    kept, n_spans = raw, 0
                out.append((len(raw), len(raw) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (rows.join(spans, "id", "left").select("id", "text", "begin", "end")
            .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))
