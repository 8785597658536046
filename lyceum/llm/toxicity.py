"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding lower-cases a text, maps look-alike letters and digits used as letters
to plain ones, and turns everything between words into single spaces.  Terms
are word stems: a term matches where a word begins with it.  The lexicon holds
a seed list plus stems learned from labelled documents.  A document's matched
weight, normalised by the square root of its length, is mapped to a probability
by a logistic curve fitted on the same labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Insults that count as toxic before anything is learned.
SEED_TERMS = ("bastard", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "retard",
              "scum", "stupid", "trash", "vermin", "worthless")
# Harmless phrases that contain a term.
EXCEPTIONS = ("clown fish", "clownfish", "foolproof", "idiot proof", "idiotproof", "trash bin", "trash can")
SEED_WEIGHT = 4.0
# Letters that look like a Latin letter, then digits and signs typed in place of one.
LOOK_ALIKES = {"а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
               "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w",
               "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
               "ı": "i", "ɑ": "a", "ɡ": "g", "ſ": "s",
               "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
_BREAKS = "".join(map(chr, range(0x21))) + "\"#%&'()*+,-./:;<=>?[\\]^_`{|}~ «»“”‘’„…–—¿¡  "
# Full-width letters are 0xFEE0 above the plain ones; zero-width characters and soft hyphens hide inside words.
_FOLD = str.maketrans({**{chr(c + 0xFEE0): chr(c) for c in range(ord("a"), ord("z") + 1)},
                       **dict.fromkeys("­​‌‍⁠﻿"), **LOOK_ALIKES, **dict.fromkeys(_BREAKS, " ")})
STEM_LENGTHS = range(3, 13)


def fold(text: str | None) -> str:
    """The text's words in folded form, each after one space; empty for null."""
    return " " + " ".join((text or "").lower().translate(_FOLD).split())


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights and the logistic curve's slope and intercept."""

    weights: dict[str, float]
    slope: float = 2.0
    intercept: float = -3.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(fold(term), (len(fold(term)), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found


def matched_weight(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Total weight of the terms outside exception phrases over the square root of its words."""
    folded = fold(text)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    if not hits:
        return 0.0
    excused = [(start, end) for start, end, weight in hits if weight is None]
    total = sum(w for s, e, w in hits if w is not None and not any(a <= s and e <= b for a, b in excused))
    return total / math.sqrt(folded.count(" "))


def _stems(rows: Iterable[tuple[str | None, int]]) -> dict[str, list[int]]:
    """For each stem: texts, toxic texts, words and words in toxic texts that begin with it."""
    seen: dict[str, list[int]] = {}
    for text, toxic in rows:
        own: Counter = Counter()
        for word, times in Counter(fold(text).split()).items():
            for n in STEM_LENGTHS[:len(word) - STEM_LENGTHS[0] + 1] if len(word) >= STEM_LENGTHS[0] else ():
                own[word[:n]] += times
        for stem, times in own.items():
            total = seen.setdefault(stem, [0, 0, 0, 0])
            total[0] += 1
            total[1] += toxic
            total[2] += times
            total[3] += times * toxic
    return seen


def learn_stems(labelled: DataFrame, size: int = 5000) -> dict[str, float]:
    """Stems whose share of toxic texts can't be chance, with log rate ratios; at most ``size``.

    A stem seen in n texts enters if n * KL(its toxic share, overall share)
    exceeds log(100 * candidates): about one chance in a hundred that any enters
    wrongly.  Of stems that contain each other the one with most toxic texts
    stays, then the one with fewest others, then the longest.  A weight compares
    how often the stem begins a word in toxic and in other texts of equal length.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _stems(zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()))
            numbers = np.array(list(found.values()), np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *map(pa.array, numbers.T.copy())],
                                             ["stem", "n", "bad", "words", "bad_words"])

    counts = (labelled.mapInArrow(count, "stem string, n long, bad long, words long, bad_words long").groupBy("stem")
              .agg(*[F.sum(c).alias(c) for c in ("n", "bad", "words", "bad_words")]).where("bad > 1").checkpoint())
    sizes = {r["toxic"]: r for r in labelled.groupBy("toxic").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
             .collect()}
    base, share = sizes[1]["n"] / (sizes[0]["n"] + sizes[1]["n"]), F.col("bad") / F.col("n")
    gain = share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    sure = counts.where((share > 2 * base) & (F.col("n") * gain > math.log(100 * max(1, counts.count()))))
    best = sure.orderBy(F.desc("bad"), "n", F.desc(F.length("stem")), "stem").limit(size).collect()
    usual, kept = math.log((sizes[1]["chars"] or 1) / (sizes[0]["chars"] or 1)), {}
    for row in best:
        if not any(row["stem"].startswith(k) or k.startswith(row["stem"]) for k in kept):
            kept[row["stem"]] = math.log((row["bad_words"] + 0.5) / (row["words"] - row["bad_words"] + 0.5)) - usual
    return {stem: weight for stem, weight in kept.items() if weight > 0}


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression, by Newton steps."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample: int = 20_000) -> ToxicityModel:
    """Learn a model from at most ``sample`` labelled documents, drawn by a hash of their ids.

    With fewer than two labels of a kind the seed list and its default curve are used.
    """
    drawn = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .orderBy(F.xxhash64("id"), "id").limit(sample))
    labelled = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
                .select("text", "toxic").checkpoint())
    sizes = dict(labelled.groupBy("toxic").count().collect())
    seeds = dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 2:
        return ToxicityModel(seeds)
    model = ToxicityModel(seeds | learn_stems(labelled))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            weights = [matched_weight(t, automaton) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(weights, pa.float64()), "y": batch.column("toxic")})

    points = labelled.mapInArrow(measure, "x double, y int").toPandas()
    return ToxicityModel(model.weights, *_fit_curve(points["x"].to_numpy(), points["y"].to_numpy(float)))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and its probability of being toxic; null and empty texts get the curve's value at no match."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            x = np.array([matched_weight(t.as_py(), automaton) for t in batch.column("text")], float)
            p = 1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(p, pa.float64())], ["id", "score"])

    return rows.mapInArrow(apply, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)
