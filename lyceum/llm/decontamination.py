"""Benchmark items that leak into documents, with edits, and where they stand.

Edit distance is searched through Hamming distance: a random walk copies a
string symbol by symbol, and a shared random table decides at each step whether
to move on or to repeat the symbol.  Two strings with few edits give walks that
soon run side by side again.  Each of several walks is sampled at several sets
of random steps.  Where a set of samples agrees with an item's, from any of its
words on, the window is a candidate if a second set or window agrees about the
place.  A window is half as long as the item, up to LONGEST_WINDOW bytes.  The whole item is then compared with the document around it: first by
the byte triples that so few edits must leave, then by exact edit distance.

An item's walks start at every word, and at every character of runs of more than
LONG_WORD bytes without a space, as in scripts that write none.  So a document
needs only every third such start for long windows, and every one for short ones.  Text is
compared as UTF-8 bytes with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.llm.texts import SMALL_BLOCK, lower_ascii, text_blocks, text_bytes, word_spans
from lyceum.session import fresh_folder

# A key holds eight samples, one byte each.
WALKS, KEYS, SAMPLES, VOTES = 2, 16, 8, 2
SHORTEST, LONGEST_WINDOW = 24, 40
LONG_WORD = 16
BLOCK_BYTES = 2 << 20
# So many walks run at a time that their places stay in the cache.
_TOGETHER = 1 << 14
#: Items and texts that are compared at a time.
_PAIRS = 1024
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where walks start, and the text that each place is in."""
    starts, ends, _ = word_spans(data, offsets)
    long = ends - starts > LONG_WORD
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[long]] += 1
    inside[ends[long]] -= 1
    here = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)
    here[starts] = True
    starts = np.flatnonzero(here)
    return starts, np.searchsorted(offsets, starts, "right") - 1


def window_of(size: int) -> int:
    """The window of an item of ``size`` bytes: half of it in steps of 8 bytes, so that few lengths occur."""
    return min(LONGEST_WINDOW, max(SHORTEST, size) // 16 * 8)


def _document_starts(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts that suffice in documents, counted anew in each text."""
    starts, text = _starts(data, offsets)
    order = np.arange(len(starts)) - np.searchsorted(starts, offsets)[text]
    some = order % max(1, window // 13) == 0
    return starts[some], text[some]


@cache
def _plan(window: int, walk: int) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]]]:
    """Whether a walk moves on at each step and symbol, and which samples (key, number) each step gives."""
    random = np.random.default_rng(walk)
    move = random.integers(0, 2, (2 * window, 256), dtype=np.int64)
    sampled: dict[int, list[tuple[int, int]]] = {}
    for key in range(KEYS):
        for i, step in enumerate(random.choice(2 * window, SAMPLES, replace=False).tolist()):
            sampled.setdefault(step, []).append((key, i))
    return move, sampled


def _walk_keys(data: np.ndarray, starts: np.ndarray, window: int, walk: int) -> np.ndarray:
    """KEYS keys per start: the symbols that the walk shows at each set of sampled steps; ``data`` are 64-bit integers."""
    move, sampled = _plan(window, walk)
    at, keys = starts.copy(), np.empty((KEYS, len(starts), SAMPLES), np.uint8)
    symbol, moved = np.empty_like(at), np.empty_like(at)
    for step in range(max(sampled) + 1):
        # No place is out of range; clipping only spares a copy.
        data.take(at, out=symbol, mode="clip")
        if step in sampled:
            small = symbol.astype(np.uint8)
            for key, i in sampled[step]:
                keys[key, :, i] = small
        move[step].take(symbol, out=moved, mode="clip")
        at += moved
    return keys.view(np.uint64)[:, :, 0]


def _triples(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of every three neighbouring bytes."""
    wide = data.astype(np.uint16)
    return wide[:-2] * np.uint16(961) + wide[1:-1] * np.uint16(31) + wide[2:]


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where the first such part ends."""
    n = len(item)
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << n - 1
    up, down, distance = full, 0, n
    best, end = n, 0
    for j, c in enumerate(text):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | full & ~(diagonal | up), up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | full & ~(diagonal | more), more & diagonal
        if distance < best:
            best, end = distance, j + 1
    return best, end


def least_edits(items: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Fewest edits that turn each item into some part of its text; all pairs advance together, byte by byte."""
    sizes, out = np.array([len(i) for i in items], np.int64), np.zeros(len(items), np.int64)
    for words in np.unique((sizes + 63) // 64).tolist():
        for part in np.array_split(same := np.flatnonzero((sizes + 63) // 64 == words), len(same) // _PAIRS + 1):
            out[part] = _least_edits([items[i] for i in part], [texts[i] for i in part], words)
    return out


def _least_edits(items: list[bytes], texts: list[bytes], words: int) -> np.ndarray:
    one, pairs = np.uint64(1), np.arange(len(items))
    sizes = np.array([len(i) for i in items], np.int64)
    # Bit p of an item's mask for a byte: whether the byte stands at place p.
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    masks = np.zeros((len(items), 256, words), np.uint64)
    np.bitwise_or.at(masks, (np.repeat(pairs, sizes), np.frombuffer(b"".join(items), np.uint8), place >> 6), one << (place & 63).astype(np.uint64))
    # Bytes after a text's end cannot lower the least number of edits.
    longest = max(map(len, texts))
    columns = np.frombuffer(b"".join(t.ljust(longest, b"\0") for t in texts), np.uint8).reshape(-1, longest).T
    up, down = np.full((words, len(items)), ~np.uint64(0)), np.zeros((words, len(items)), np.uint64)
    top, edits, best = (sizes - 1 & 63).astype(np.uint64), sizes.copy(), sizes.copy()
    for column in columns:
        mask = masks[pairs, column].T
        plus = minus = np.zeros(len(items), np.uint64)
        for word in range(words):
            higher, lower = up[word], down[word]
            same = mask[word] | minus
            diagonal = ((same & higher) + higher ^ higher) | same
            more, less = lower | ~(diagonal | higher), higher & diagonal
            if word == words - 1:
                edits += (more >> top & one).astype(np.int64) - (less >> top & one).astype(np.int64)
            shifted, fewer = more << one | plus, less << one | minus
            beside = mask[word] | lower
            up[word], down[word] = fewer | ~(beside | shifted), shifted & beside
            plus, minus = more >> np.uint64(63), less >> np.uint64(63)
        np.minimum(best, edits, out=best)
    return best


@dataclass(frozen=True)
class ItemIndex:
    """A block of benchmark items with their byte triples and sampled walks."""

    ids: list[int]
    texts: list[bytes]
    triples: list[np.ndarray]
    window: int
    #: The item and the offset in it of each start.
    owner: np.ndarray
    place: np.ndarray
    #: For each walk and set of samples: which hashes occur, the sorted keys, and the start of each.
    keys: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys * _SPREAD) >> np.uint64(65 - size.bit_length())


def index_items(ids: list[int], texts: list[str]) -> ItemIndex:
    """Index items that have the same window."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    data = lower_ascii(data)
    starts, owner = _starts(data, offsets)
    window = window_of(int(np.diff(offsets).min()))
    # An item's first start counts even if blanks before it leave less than a window.
    fits = (starts + window <= offsets[owner + 1]) | (np.diff(owner, prepend=-1) > 0)
    starts, owner = starts[fits], owner[fits]
    padded, keys = np.concatenate([data, np.zeros(2 * window, np.int64)]), []
    size = 1 << max(12, 5 + len(starts).bit_length())
    for walk in range(WALKS):
        keys.append([])
        for key in _walk_keys(padded, starts, window, walk):
            order = np.argsort(key, kind="stable").astype(np.int32)
            occurs = np.zeros(size, bool)
            occurs[_slots(key, size)] = True
            keys[-1].append((occurs, key[order], order))
    raw = data.tobytes()
    return ItemIndex(ids, [raw[a:b] for a, b in zip(offsets, offsets[1:])],
                     [_triples(data[a:b]) for a, b in zip(offsets, offsets[1:])], window, owner, starts - offsets[owner], keys)


def _candidates(data: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int]]:
    """(text, item, about where the item would start) that at least VOTES windows or sets of samples agree on."""
    starts, text = _document_starts(data, offsets, index.window)
    padded, found = np.concatenate([data, np.zeros(2 * index.window, np.int64)]), [np.zeros(0, np.int64)]
    # An item's place may lie a little before the data.
    wide = (len(data) >> 5) + (1 << 20)
    for first in range(0, len(starts), _TOGETHER):
        here = starts[first:first + _TOGETHER]
        for walk, tables in enumerate(index.keys):
            for key, (occurs, keys, order) in zip(_walk_keys(padded, here, index.window, walk), tables):
                maybe = np.flatnonzero(occurs.take(_slots(key, len(occurs)).view(np.int64)))
                low = np.searchsorted(keys, key[maybe], "left")
                size = np.searchsorted(keys, key[maybe], "right") - low
                hit = np.repeat(maybe, size)
                k = order[np.arange(len(hit)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)]
                # Places within 32 bytes of each other are one candidate: the comparison looks further around.
                place = (here[hit] - index.place[k] >> 5) + (1 << 19)
                found.append((text[first + hit] * len(index.ids) + index.owner[k]) * wide + place)
    places, votes = np.unique(np.concatenate(found), return_counts=True)
    pair, place = np.divmod(places[votes >= VOTES], wide)
    return list(zip((pair // len(index.ids)).tolist(), (pair % len(index.ids)).tolist(), (place - (1 << 19)).tolist()))


def _confirm(around: bytes, item: bytes, allowed: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the item in the text around a candidate, if at most ``allowed`` edits are needed."""
    at = around.find(item)
    if at >= 0:
        return at, at + len(item), 0
    edits, end = edit_distance(item, around)
    if edits > allowed:
        return None
    _, size = edit_distance(item[::-1], around[:end][::-1])
    return end - size, end, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item that it holds: ids, edits, similarity and byte span.

    An item is held if at most (1 - similarity) of its bytes must be edited to
    turn it into a part of the document; of several places one with fewest edits
    counts.  Items shorter than SHORTEST bytes say nothing and are left out, as
    are null texts.  Documents that share an id give their rows under that id.
    The benchmark is read in blocks of bounded size, each held against all documents;
    items with different windows are in different blocks.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        F.octet_length("text") >= SHORTEST)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = f"{id_col} long, item_id long, edits int, similarity double, start long, end long"
    fields = pa.schema([(id_col, pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64()),
                        ("start", pa.int64()), ("end", pa.int64())])
    out = docs.sparkSession.createDataFrame([], schema)
    blocks: dict[int, list] = {}
    sizes: dict[int, int] = {}

    def search(block: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index_items([r["id"] for r in block], [r["text"] for r in block]))

        def held(likely: list[tuple], index: ItemIndex) -> pa.RecordBatch:
            """The items that texts really hold, of (text, its id, item, place, allowed edits, words around the place)."""
            best: dict[tuple[int, int], tuple] = {}
            edits = least_edits([index.texts[c[2]] for c in likely], [c[5] for c in likely])
            for (text, name, item, low, allowed, around), least in zip(likely, edits.tolist()):
                if least <= allowed and least < best.get((text, item), (0, 1 << 60))[1]:
                    start, end, _ = _confirm(around, index.texts[item], allowed)
                    best[text, item] = name, least, 1 - least / len(index.texts[item]), low + start, low + end
            rows = [(h[0], index.ids[item], *h[1:]) for (_, item), h in best.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows) if rows else [[]] * 6, fields)], schema=fields)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, likely, before = shared.value, [], 0
            seen = np.zeros(1 << 16, bool)
            for batch in text_blocks(batches, "text", SMALL_BLOCK):
                data, offsets = text_bytes(batch.column("text"))
                data, names = lower_ascii(data), batch.column("id")
                triples = _triples(data)
                for text, item, place in _candidates(data, offsets, index):
                    start, stop, size = int(offsets[text]), int(offsets[text + 1]), len(index.texts[item])
                    allowed = int(size * (1 - similarity) + 1e-9)
                    low, high = max(start, (place << 5) - allowed), min(stop, (place << 5) + size + allowed + 32)
                    # An edit changes three triples at most.
                    around = triples[low:max(low, high - 2)]
                    seen[around] = True
                    common = np.count_nonzero(seen[index.triples[item]])
                    seen[around] = False
                    if common >= size - 2 - 3 * allowed:
                        likely.append((before + text, names[text].as_py(), item, low - start, allowed, data[low:high].tobytes()))
                before += batch.num_rows
                # Compared in large numbers, but with all places of a text together.
                if len(likely) > 4 * _PAIRS:
                    yield held(likely, index)
                    likely = []
            yield held(likely, index)

        return rows.mapInArrow(apply, schema)

    for row in items.toLocalIterator():
        size = len(row["text"].encode())
        window = window_of(size)
        blocks.setdefault(window, []).append(row)
        sizes[window] = sizes.get(window, 0) + size
        if sizes[window] > BLOCK_BYTES:
            out, sizes[window] = out.unionByName(search(blocks.pop(window))), 0
    for block in blocks.values():
        out = out.unionByName(search(block))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; rows without an id stay."""
    # Stored first: with the ids' real size known, few of them are broadcast and the documents stay where they are.
    path = fresh_folder(docs.sparkSession, "leaks")
    find_leaks(docs, benchmark, similarity, id_col, text_col).select(F.col(id_col).alias("__leak")).distinct().write.parquet(path)
    leaks = docs.sparkSession.read.parquet(path)
    return docs.join(leaks, docs[id_col] == F.col("__leak"), "left_anti")
