"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm the links.

1. Every text gets its set of word shingles, the minima of many universal hash
   functions over it, and one key per band of minima.  Texts with equal sets
   are treated as one from here on.
2. Texts that share a band key are tied to one of them, the hub, if their
   signatures agree in half of the minima or more.  A bucket whose hub turns
   texts away goes on without the hub and what is close to it: with new hubs
   while these settle much, then by comparing all that are left.  Components of
   the ties are neighbourhoods.  They are wider than the wanted similarity: two
   texts of a bucket that agree in 70 % of the minima always lie in the same one.
3. Within a neighbourhood the full sets are compared.  A search from text to
   text visits each one once, so links number fewer than texts, yet everything
   connected by true links is connected by the links returned.  A large
   neighbourhood is dealt out in blocks, and every pair of blocks is searched.
4. Components of the confirmed links are the groups.

Words are lower-cased in A-Z.  A text with fewer words than a shingle has one
shingle, its whole word sequence.  Texts without words, and rows without an
id, are linked with nothing.  Rows that share an id share their group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lyceum.llm.texts import SMALL_BLOCK, lower_ascii, mix, span_hashes, text_blocks, text_bytes, word_spans
from lyceum.operators.components import connected_components

BANDS, ROWS = 24, 5
BLOCK = 4096
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(1 << 63, size=BANDS * ROWS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, bounds = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[:len(hashes) - i] = rolled[:len(hashes) - i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:  # the whole sequence, told apart from full shingles by its digest
            whole = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64)[:b > a])
    return sets


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each non-empty set, one column per set."""
    flat = np.concatenate(sets)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(_FACTORS), len(sets)), np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[i] = np.minimum.reduceat(((flat * factor + shift) >> np.uint64(32)).astype(np.uint32), first)
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Columns id, n_shingles, digest of the set, its band keys and one byte of each minimum."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", SMALL_BLOCK):
            sets = shingle_sets(batch.column("text"), words)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands, short = [None] * len(sets), [None] * len(sets)
            if full:
                minima = _minima([sets[i] for i in full])
                keys = np.zeros((BANDS, len(full)), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys * np.uint64(31) + minima[row::ROWS])
                for i, key, sign in zip(full, keys.T.astype(np.int64), (minima & 255).astype(np.uint8).T):
                    bands[i], short[i] = key, sign.tobytes()
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(short, pa.binary())],
                ["id", "n_shingles", "digest", "bands", "signature"])

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>, signature binary")


@F.arrow_udf(DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal signature bytes."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
    return pa.array((a == b).mean(axis=1) if len(left) else np.zeros(0))


def _meeting_places(rows: DataFrame, group: list[str], member: str, size: str) -> DataFrame:
    """``rows`` with a ``place`` for each pair of blocks that they are in; any two rows of a group meet in one.

    Column ``size`` has the number of rows of the group.
    """
    dealt = (rows.withColumn("blocks", F.ceil(F.col(size) / BLOCK).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")))
    # With one block a row goes to one place; with more, to one place for each pair that its block is in.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))))
    return dealt.withColumn("other", other).select(
        *rows.columns, F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other")).alias("place"))


def signature_links(signs: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between rows that agree in ``least`` of their bytes; they connect all that such links can connect."""
    need, links, queue = least * signs.shape[1], [], []
    left, rest = np.arange(len(signs)), signs
    while len(left):
        if not queue:
            queue, left, rest = [left[0]], left[1:], rest[1:]
        at = queue.pop()
        near = np.count_nonzero(rest == signs[at], axis=1) >= need
        if near.any():
            links += [(at, i) for i in left[near]]
            queue += left[near].tolist()
            left, rest = left[~near], rest[~near]
    return links


def _compare_all(left: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """Links (u, v) between the texts of each bucket in ``left`` (id, band, key, n) that agree in ``least`` of the minima."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, signs, found = None, [], [], []

        def settle() -> None:
            table = np.frombuffer(b"".join(signs), np.uint8).reshape(len(signs), -1)
            found.extend((ids[a], ids[b]) for a, b in signature_links(table, least))
            ids.clear()
            signs.clear()

        def links() -> pa.RecordBatch:
            ends = np.array(found, np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["u", "v"])

        for batch in batches:
            for here, node, sign in zip(*(batch.column(c).to_pylist() for c in ("place", "id", "signature"))):
                if here != place and ids:
                    settle()
                place = here
                ids.append(node)
                signs.append(sign)
            yield links()
        if ids:
            settle()
            yield links()

    return (_meeting_places(left, ["band", "key"], "id", "n").join(signed, "id").select("place", "id", "signature")
            .repartition("place").sortWithinPartitions("place").mapInArrow(search, "u long, v long"))


def neighbourhoods(texts: DataFrame, least: float = 0.5, close: float = 0.8) -> DataFrame:
    """Node and component for texts tied by a shared bucket and by signatures that agree in ``least`` of the minima.

    What agrees with a hub in ``close`` of the minima needs no other tie in that
    bucket: all that differs from it in no more than ``close - least`` is tied to the hub too.
    """
    signed = texts.select("id", "signature")
    left = texts.select("id", F.posexplode("bands").alias("band", "key"))
    ties, before = None, None
    while True:
        hubs = (left.groupBy("band", "key").agg(F.min_by("id", F.xxhash64("id")).alias("hub"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
        tried = left.select("id", "band", "key").join(hubs, ["band", "key"]).where("id != hub")
        compared = (tried.select("id", "hub").distinct().join(signed, "id")
                    .join(signed.select(F.col("id").alias("hub"), F.col("signature").alias("other")), "hub")
                    .select("id", "hub", _agreement("signature", "other").alias("agreement")).checkpoint())
        tied = compared.where(F.col("agreement") >= least).select(F.col("id").alias("u"), F.col("hub").alias("v"))
        ties = ties.unionByName(tied) if ties else tied
        apart = tried.join(compared.where(F.col("agreement") < close), ["id", "hub"])
        unsettled = (apart.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("agreement").alias("worst"))
                     .where((F.col("n") > 1) & (F.col("worst") < least)).drop("worst"))
        left = apart.select("id", "band", "key").join(unsettled, ["band", "key"]).checkpoint()
        rows, largest = left.agg(F.count("*"), F.max("n")).first()
        if not rows or largest <= BLOCK or before and rows > 0.9 * before:
            break
        before = rows
    return connected_components(ties.unionByName(_compare_all(left, signed, least)) if rows else ties)


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets with 100 * intersection >= percent * union that connect all that such links can connect."""
    sizes = np.array([len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[code] > 1
    code, owner = code[shared], owner[shared]
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    mark, links = np.zeros(len(times), bool), []
    waiting = np.ones(len(sets), bool)
    left_code, left_owner = code, owner
    for seed in range(len(sets)):
        queue = [seed] if waiting[seed] else []
        waiting[seed] = False
        while queue:
            at = queue.pop()
            own = code[bounds[at]:bounds[at + 1]]
            if not len(own) or not len(left_code):
                continue
            mark[own] = True
            common = np.bincount(left_owner[mark[left_code]], minlength=len(sets))
            mark[own] = False
            near = np.flatnonzero(waiting & (common > 0) & (100 * common >= percent * (sizes[at] + sizes - common)))
            if len(near):
                links += [(int(ids[at]), int(ids[i])) for i in near]
                waiting[near] = False
                queue += near.tolist()
                keep = waiting[left_owner]
                left_code, left_owner = left_code[keep], left_owner[keep]
    return links


def confirmed_links(docs: DataFrame, near: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) within neighbourhoods, confirmed on the full shingle sets of the texts."""
    sizes = near.groupBy("component").agg(F.count("*").alias("n"))
    places = _meeting_places(near.join(sizes, "component"), ["component"], "node", "n").select("node", "place")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            links = np.array(spanning_links(np.array(ids), sets, percent) if len(ids) > 1 else [], np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["u", "v"])

        for batch in text_blocks(batches, "text", SMALL_BLOCK):
            rows = zip(batch.column("place").to_pylist(), batch.column("node").to_pylist(), shingle_sets(batch.column("text"), words))
            for here, node, own in rows:
                if here != place and ids:
                    yield found()
                    ids, sets = [], []
                place = here
                ids.append(node)
                sets.append(own)
        if ids:
            yield found()

    texts = docs.join(near.select("node"), docs["id"] == F.col("node")).select("node", "text")
    return (texts.join(places, "node").repartition("place").sortWithinPartitions("place", "node")
            .mapInArrow(search, "u long, v long"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """For each row: its id, n_shingles, component_id (smallest id of its group) and kept (it is that row)."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = signatures(rows, words).checkpoint()
    linkable = signed.where("id is not null and n_shingles > 0")
    # Of texts with equal sets the one with the smallest id stands for all.
    first = linkable.groupBy("digest").agg(F.min(F.struct("id", "bands", "signature")).alias("one"))
    texts = first.select("digest", "one.*").checkpoint()
    near = neighbourhoods(texts).checkpoint()
    groups = connected_components(confirmed_links(rows, near, words, percent))
    settled = texts.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("id", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("digest")).alias("digest"))
            .join(settled, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the row of smallest id left of each group; rows without an id stay."""
    gone = near_groups(docs, id_col, text_col, words, percent).where("not kept").select(F.col(id_col).alias("__gone")).distinct()
    return docs.join(gone, docs[id_col] == F.col("__gone"), "left_anti")
