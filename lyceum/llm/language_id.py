"""Word-level language labels from a linear-chain conditional random field.

Every word is scored by its affixes (first and last three bytes), its byte
trigrams and its identity (a learned lexicon); learned transitions tie
neighbouring words together.  Forward-backward gives each word's language
probabilities, so texts that switch language are labelled word by word, and a
document's language is the one with the highest mean probability.

Texts are cut into pieces that advance side by side.  A first sweep multiplies
each piece's transfer matrices, a second carries messages across pieces, and a
third fills in the words, so the result equals a pass from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lyceum.llm.texts import SMALL_BLOCK, lower_ascii, span_hashes, text_blocks, text_bytes, word_spans

SLOTS = 1 << 16
PIECE = 64
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights (3 * SLOTS rows) and log transitions between languages."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of all trigrams in word order with each word's first position, and (words, 3) affix and lexicon rows."""
    low = lower_ascii(data).astype(np.uint32)
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    solid = np.cumsum(inside[:-1]).astype(bool)
    padded = np.concatenate([[0], np.where(solid, low, 0), [0, 0, 0]]).astype(np.uint32)
    code = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
    trigram = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    # Trigrams centred on the word's bytes; the first and last reach over its edges.
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    rows = trigram[:len(data)][solid]
    head = code[np.minimum(starts + 1, ends - 1)] * np.uint32(0x85EBCA6B) >> np.uint32(16)
    tail = code[np.maximum(ends - 2, starts)] * np.uint32(0xC2B2AE35) >> np.uint32(16)
    word = (span_hashes(low.astype(np.uint8), starts, ends) >> np.uint64(48)).astype(np.uint32)
    return rows, np.stack([head + SLOTS, tail + SLOTS, word + 2 * SLOTS], axis=1), first


def _emissions(model: LanguageModel, features: tuple) -> np.ndarray:
    """Each word's score per language: the mean over its trigrams plus its affixes and identity."""
    rows, own, first = features
    sizes = np.diff(np.append(first, len(rows)))[:, None]
    return np.add.reduceat(model.weights[rows], first) / sizes + model.weights[own].sum(axis=1)


def _messages(potential: np.ndarray, live: np.ndarray, step: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Forward messages of all words: potential is (PIECE, pieces, k), step the (k, k) transition factors.

    ``live`` marks real words, which fill each piece from its first place.
    ``document`` numbers each piece's text; its pieces stand in order.
    """
    places, pieces, k = potential.shape
    product = np.broadcast_to(np.eye(k), (pieces, k, k)).copy()
    for t in range(places):
        ahead = (product.reshape(-1, k) @ step).reshape(pieces, k, k) * potential[t][:, None, :]
        ahead /= ahead.max(axis=(1, 2), keepdims=True)
        product = np.where(live[t][:, None, None], ahead, product)
    entry = np.full((pieces, k), 1.0 / k)
    begin = np.flatnonzero(np.diff(document, prepend=-1))
    size = np.diff(np.append(begin, pieces))
    for t in range(1, size.max(initial=1)):
        at = begin[size > t] + t
        ahead = (entry[at - 1][:, None, :] @ product[at - 1])[:, 0]
        entry[at] = ahead / ahead.sum(axis=1, keepdims=True)
    out = np.empty_like(potential)
    for t in range(places):
        ahead = (entry @ step) * potential[t]
        entry = np.where(live[t][:, None], ahead / ahead.sum(axis=1, keepdims=True), entry)
        out[t] = entry
    return out


def word_probabilities(emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward: (words, k) language probabilities; ``bounds`` are the texts' word offsets.

    ``transitions`` are logs of rows that sum to one.
    """
    k, lengths = emissions.shape[1], np.diff(bounds)
    pieces = -(-lengths // PIECE)
    document = np.repeat(np.arange(len(lengths)), pieces)
    within = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = bounds[document] + within * PIECE
    size = np.minimum(PIECE, bounds[document + 1] - begin)
    live = np.arange(PIECE)[:, None] < size
    at = np.where(live, begin + np.arange(PIECE)[:, None], 0)
    potential = np.exp(emissions - emissions.max(axis=1, keepdims=True))[at] + 1e-30
    step = np.exp(transitions)
    forward = _messages(potential, live, step, document)
    # The same sweep over mirrored texts; each piece is turned so that its real words come first again.
    turn = np.where(live, size - 1 - np.arange(PIECE)[:, None], 0)
    mirrored = np.take_along_axis(potential, turn[:, :, None], axis=0)[:, ::-1]
    last = document[-1] if len(document) else 0
    backward = _messages(mirrored, live[:, ::-1], step.T, last - document[::-1])[:, ::-1]
    backward = np.take_along_axis(backward, turn[:, :, None], axis=0)
    joint = forward * backward / potential
    joint /= joint.sum(axis=2, keepdims=True)
    out = np.empty((len(emissions), k))
    out[at[live]] = joint[live]
    return out


def fit(texts: list[str], languages: list[str], steps: int = 12, switch_every: int = 24) -> LanguageModel:
    """Train on whole labelled texts by gradient ascent on the field's log-likelihood.

    The texts are cut into runs of ``switch_every`` words and dealt out anew in
    a fixed random order, which makes the switching text that transitions are
    learned from; half of the runs stay next to their own neighbour.
    """
    names = tuple(sorted(set(languages)))
    column = pa.array(texts, pa.string())
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets)
    gold = np.repeat(np.searchsorted(names, languages), np.diff(bounds))
    run = np.arange(len(starts)) // (2 * switch_every)
    order = np.argsort(np.random.default_rng(7).permutation(run.max(initial=0) + 1)[run], kind="stable")
    rows, own, first = _features(data, starts, ends)
    k, n = len(names), len(starts)
    sizes = np.diff(np.append(first, len(rows)))
    share = np.repeat(1.0 / sizes, sizes)
    model = LanguageModel(names, np.zeros((3 * SLOTS, k)), np.where(np.eye(k, dtype=bool), 0.0, -2.0))
    truth = np.eye(k)[gold]
    chain = np.unique(np.arange(0, n + 4096, 4096).clip(max=n))
    moment, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for t in range(1, steps + 1):
        p = np.empty((n, k))
        emissions = _emissions(model, (rows, own, first))
        p[order] = word_probabilities(emissions[order], chain, model.transitions)
        miss = truth - p
        slope = np.stack([np.bincount(rows, np.repeat(miss[:, j], sizes) * share, 3 * SLOTS)
                          + np.bincount(own.ravel(), np.repeat(miss[:, j], 3), 3 * SLOTS) for j in range(k)], axis=1)
        slope -= 0.1 * model.weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        model.weights[:] += 0.1 * (moment / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-3)
        # Expected against observed moves between neighbours set the transitions.
        seen = truth[order][:-1].T @ truth[order][1:] + 1
        model.transitions[:] = np.log(seen / seen.sum(axis=1, keepdims=True))
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = 600) -> LanguageModel:
    """Fit a model on ``sample`` whole texts with a known language, drawn by a hash of their ids."""
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    drawn = known.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .join(F.broadcast(drawn), "id", "left_semi").orderBy("id", "text").limit(sample).collect())
    if not rows:
        return LanguageModel((), np.zeros((3 * SLOTS, 0)), np.zeros((0, 0)))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def label_texts(texts: pa.Array, field: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language, mean probability of it over the words, and number of switches between languages."""
    names = np.array([*field.languages, UNKNOWN], dtype=object)
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    n = len(offsets) - 1
    best, score, switches = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n, np.int64)
    # Most texts have an ASCII letter; only the others are looked at closely.
    letters = np.array(pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False))
    for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
        letters[i] = _has_letter(texts[i].as_py())
    if len(starts) and field.languages:
        p = word_probabilities(_emissions(field, _features(data, starts, ends)), bounds, field.transitions)
        total = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0)])
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))[:, None]
        top = p.argmax(axis=1)
        moved = np.concatenate([[0, 0], np.cumsum(top[1:] != top[:-1])])
        best = np.where(letters, mean.argmax(axis=1), best)
        score = np.where(letters, mean.max(axis=1).clip(0, 1), 0.0)
        full = letters & (np.diff(bounds) > 0)
        switches[full] = moved[bounds[1:][full]] - moved[bounds[:-1][full] + 1]
    return names[best], score, switches


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``lang_pred``, ``score`` (mean word probability) and ``n_switches`` between languages.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if the model knows no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", SMALL_BLOCK):
            best, score, switches = label_texts(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best, pa.string()), pa.array(score), pa.array(switches)],
                                             ["id", "lang_pred", "score", "n_switches"])

    schema = StructType([rows.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("n_switches", LongType())])
    return rows.mapInArrow(label, schema).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col, SMALL_BLOCK):
            yield batch.filter(pa.array(label_texts(batch.column(text_col), shared.value)[0] != UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)
