"""Prediction by partial matching: log-probabilities of texts from a byte-context trie.

The trie counts which byte follows each context of up to five bytes in the
training texts.  A byte is coded in the longest known context; if it never
followed there, an escape is coded (half a count for each distinct
follower, taken from that follower's own) and the next shorter context decides among the bytes not excluded
yet.  Texts are lower-cased in A-Z, begin at a start mark and end with an end
mark, so the probabilities of all texts add up to at most one.

The trie is never in one place.  Documents are dealt to blocks of about 32 MB,
and each block asks for the distinct byte strings in it.  Their counts are summed
over all blocks, and strings whose contexts end in the same two bytes are rated
together, as all their contexts of two bytes or more stand there too; counts of
single bytes and pairs, at most 65,536, go to every task.  The rates are joined
back to the blocks that asked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.llm.texts import lower_ascii, text_blocks, text_bytes
from lyceum.session import fresh_folder

ORDER = 5
# Bytes that UTF-8 never uses.
START, END = 0xFE, 0xFF
BLOCK_BYTES = 32 << 20
GROUP_STRINGS = 500_000
_BYTE = np.uint64(8)


def _low(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and end mark with its ORDER predecessors as one number, and each text's first position."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    line = np.full(len(data) + n * (ORDER + 1), START, np.uint8)
    line[np.arange(len(data)) + np.repeat(np.arange(n) * (ORDER + 1) + ORDER, sizes)] = lower_ascii(data)
    line[offsets[1:] + np.arange(n) * (ORDER + 1) + ORDER] = END
    codes = np.zeros(max(0, len(line) - ORDER), np.uint64)
    for j in range(ORDER + 1):
        codes = codes << _BYTE | line[j:len(codes) + j]
    return codes[line[ORDER:] != START], offsets[:-1] + np.arange(n)


@dataclass(frozen=True)
class _Level:
    """Contexts of one length: sorted grams (context and next byte), their counts, and totals per context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    #: What is left in the next shorter context once this one's followers are excluded.
    rest_total: np.ndarray
    rest_kinds: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the sorted keys, or -1."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, -1)


class Trie:
    """Levels of the model from no context up to ``order`` bytes; the shortest may be given."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shortest: Sequence[_Level] = (), order: int = ORDER):
        self.levels: list[_Level] = list(shortest)
        grams = grams.astype(np.uint64)
        for size in range(len(shortest) + 1, order + 2 if len(grams) else 0):
            short, at = np.unique(grams & _low(size), return_inverse=True)
            count = np.bincount(at, counts, len(short))
            contexts, first, kinds = np.unique(short >> _BYTE, return_index=True, return_counts=True)
            total = np.add.reduceat(count, first)
            rest_total, rest_kinds = np.zeros(len(contexts)), np.zeros(len(contexts))
            if size > 1:
                below = self.levels[-1]
                parent = _find(below.contexts, contexts & _low(size - 2))
                shared = np.add.reduceat(below.counts[_find(below.grams, short & _low(size - 1))], first)
                rest_total, rest_kinds = below.total[parent] - shared, below.kinds[parent] - kinds
            self.levels.append(_Level(short, count, contexts, total, kinds, rest_total, rest_kinds))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each number's last byte after the bytes before it."""
        out, todo = np.zeros(len(codes)), np.arange(len(codes))
        above = np.full(len(codes), -1)
        for size in range(len(self.levels), 0, -1):
            level, code = self.levels[size - 1], codes[todo] & _low(size)
            context, gram = _find(level.contexts, code >> _BYTE), _find(level.grams, code)
            total, kinds = level.total[context], level.kinds[context].astype(float)
            if size < len(self.levels):
                longer = self.levels[size]
                total = np.where(above >= 0, longer.rest_total[above], total)
                kinds = np.where(above >= 0, longer.rest_kinds[above], kinds)
            share = np.where(gram >= 0, level.counts[gram] - 0.5, kinds / 2) / np.maximum(total, 1)
            out[todo] += np.log10(np.where((context >= 0) & (share > 0), share, 1.0))
            missed = gram < 0
            todo, above = todo[missed], context[missed]
        out[todo] -= np.log10(256 - min(255, len(self.levels[0].grams)))
        return out


def _asked(texts: pa.Table) -> pa.Table:
    """Each distinct byte string of a block, and how often training texts hold it."""
    held = [(np.zeros(0, np.uint64), np.zeros(0))]
    for batch in (part for whole in texts.to_batches() for part in text_blocks([whole], "text")):
        codes, first = byte_strings(*text_bytes(batch.column("text")))
        trained = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), np.diff(first, append=len(codes)))
        grams, at = np.unique(codes, return_inverse=True)
        held.append((grams, np.bincount(at, trained, len(grams))))
        if len(held) > 8:
            held = [_merged(held)]
    grams, counts = _merged(held)
    return pa.table({"block": np.full(len(grams), texts["block"][0].as_py()), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([c for _, c in held]), len(grams))


def score(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score``, the log10 probability of its text; a null text counts as empty.

    ``train`` is a condition on ``docs`` that picks the texts to learn from.
    Without any, all bytes are equally likely.  Texts are scored whole, however
    long, and repeated rows each get their score.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(max(8, size // BLOCK_BYTES))))
    path = fresh_folder(spark, "byte-strings")
    rows.groupBy("block").applyInArrow(_asked, "block long, gram long, n long").write.parquet(path)
    asked = spark.read.parquet(path)

    pairs = asked.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n"), F.count("*").alias("strings")).toArrow()
    known = pairs.filter(pc.greater(pairs["n"], 0))
    # Nothing learned: only an end mark, so that all other bytes are equally likely.
    shortest = Trie(*(known[c].to_numpy() for c in ("pair", "n")), order=1) if known.num_rows else Trie(np.array([END]), np.ones(1), order=0)
    groups = max(8, (pc.sum(pairs["strings"]).as_py() or 0) // GROUP_STRINGS)

    def rate(strings: pa.Table) -> pa.Table:
        grams, counts = strings["gram"].to_numpy().astype(np.uint64), strings["n"].to_numpy()
        trie = Trie(grams[counts > 0], counts[counts > 0], shortest.levels)
        return pa.table({"gram": strings["gram"], "log": trie.log10(grams)})

    def total(key: tuple, texts: pa.Table, rates: pa.Table) -> pa.Table:
        order = np.argsort(rates["gram"].to_numpy())
        grams, logs = rates["gram"].to_numpy()[order].astype(np.uint64), rates["log"].to_numpy()[order]
        ids, sums = [], []
        for batch in (part for whole in texts.to_batches() for part in text_blocks([whole], "text")):
            codes, first = byte_strings(*text_bytes(batch.column("text")))
            distinct, at = np.unique(codes, return_inverse=True)
            ids.append(batch.column("id"))
            sums.append(np.add.reduceat(logs[np.searchsorted(grams, distinct)][at], first))
        return pa.table({"id": pa.chunked_array(ids), "score": np.concatenate(sums)})

    context = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    rates = (asked.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("part", F.pmod(F.xxhash64(context), F.lit(groups)))
             .groupBy("part").applyInArrow(rate, "gram long, log double"))
    answers = asked.select("block", "gram").join(rates, "gram")
    return (rows.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(total, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col))
