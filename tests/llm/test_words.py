"""Source mixing, periodic runs, spelling variants, leaks and piece encoding, against plain versions of themselves."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lyceum.llm import decontamination, mixing, periodic_runs, sentence_pieces, spelling

SCHEMA = "doc_id long, text string, source string, size string, word string, part string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: word texts with loops, misspellings, odd rows, equal rows, one long text, and columns named as the operators' own."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéÀ") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    words += [w[:2] + rng.choice("abc") + w[3:] for w in words]
    rows = []

    def pick():  # the altered words are rare
        return rng.choice(words if rng.random() < 0.1 else words[:60])

    for i in range(120):
        text = [pick() for _ in range(rng.randint(1, 150))]
        at, period = rng.randrange(len(text)), rng.randint(1, 4)
        text[at:] = [text[at + j % min(period, len(text) - at)] for j in range(len(text) - at)]
        rows.append((i, rng.choice([" ", "\n", "\t  "]).join(text), rng.choice(["a", "b", "é", None]), "x", "y", "z"))
    rows += [(200, None, "a", "x", "y", "z"), (201, "", None, "x", "y", "z"), (202, " \x0b\n", "empty", "x", "y", "z"), rows[3], rows[3]]
    rows.append((203, " ".join(pick() for _ in range(30_000)), "b", "x", "y", "z"))
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def plain_runs(words, least, repeats):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(least, repeats * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_in_random_words():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 50))]
        least, repeats = rng.choice([(6, 4), (2, 2), (9, 3)])
        hashes = np.array(words, np.uint64) + np.uint64(1)
        got = periodic_runs.runs_in_words(hashes, least, repeats).tolist() if words else []
        assert list(map(tuple, got)) == plain_runs(words, least, repeats)


def test_runs_in_documents(docs):
    got = Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in periodic_runs.find_runs(docs).collect())
    expected = Counter()
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        if len(words) > 1000:  # no loops were made there
            assert any(k[0] == r["doc_id"] for k in got)
            expected += Counter(k for k in got if k[0] == r["doc_id"])
            continue
        runs = plain_runs(words, 6, 4)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected[r["doc_id"], tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert got == expected and any(runs for _, runs, _ in got)


def test_spelling_variants(docs):
    n = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]{6,}", (r["text"] or "").translate(str.maketrans("ABC", "abc"))))
    n = {w: c for w, c in n.items() if c >= 5}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling.group_variants(docs, ratio=2).collect()}
    assert got == {(w, form.get(w), root(w), c, len(near[w]), n[form[w]] if w in form else None) for w, c in n.items()}
    assert form


def test_mix(docs):
    rows = [r.asDict() for r in mixing.mix_sources(docs, (5, 2, 1), 1.5, 2).collect()]
    assert Counter(map(str, rows)) == Counter(str(r.asDict()) for r in mixing.mix_sources(docs.repartition(2), (5, 2, 1), 1.5, 2).collect())
    source, size = {r["doc_id"]: r["source"] for r in docs.collect()}, Counter()
    for r in docs.collect():
        size[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(size.values())
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        above = {s for s in free if share[s] >= 2 * size[s]}
        target |= {s: 2 * size[s] for s in above} if above else share
        left, free = left - sum(2 * size[s] for s in above), free - above if above else set()
    taken = Counter()
    for r in rows:
        assert r["source_size"] == size[source[r["doc_id"]]] and r["target"] == pytest.approx(target[source[r["doc_id"]]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)


def test_mixed_documents_hold_the_taken_words(docs):
    unique = docs.dropDuplicates(["doc_id"])
    mixed = mixing.mix_sources(unique, (1,), 0.7, 2)
    copies = mixing.repeat_documents(unique, mixed)
    got = {r["doc_id"]: r["n"] for r in copies.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert copies.columns == docs.columns and got == {r["doc_id"]: r["taken"] for r in mixed.where("taken > 0").collect()}


def test_empty_tables(docs):
    none = docs.where("false")
    assert mixing.mix_sources(none, (5, 2, 1)).count() == periodic_runs.find_runs(none).count() == spelling.group_variants(none).count() == 0


def test_edits_of_many_pairs_at_a_time():
    rng = random.Random(2)
    items = [bytes(rng.choice(b"ab ") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    texts = [bytes(rng.choice(b"ab ") for _ in range(rng.randint(0, 20))) + i[:rng.randint(0, len(i))] + b"a" + i[-rng.randint(1, 9):] for i in items]
    assert decontamination.least_edits(items, texts).tolist() == [decontamination.edit_distance(i, t)[0] for i, t in zip(items, texts)]


@pytest.mark.parametrize("percent, least", [(0, 1.0), (10, 0.97), (15, 0.93), (20, 0.85)])
def test_edited_items_are_found(spark, percent, least):
    # Made up: items of random words, put between other words with some of their bytes replaced.
    rng = random.Random(percent)
    words = ["".join(rng.choice("etaoinshrd") for _ in range(rng.randint(1, 9))) for _ in range(2000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(16, 60)))) for i in range(150)]
    texts = []
    for i, text in items:
        edited = list(text)
        for at in rng.sample(range(len(text)), len(text) * percent // 100):
            edited[at] = rng.choice("xyzk")
        texts.append((i, " ".join(rng.choice(words) for _ in range(20)) + " " + "".join(edited) + " " + " ".join(rng.choice(words) for _ in range(20))))
    texts.append((999, " ".join(rng.choice(words) for _ in range(3000))))
    hits = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(a == b for a, b in hits) and len(hits) >= least * len(items)


def test_pieces_have_the_best_score_and_long_texts_end():
    vocabulary = sentence_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    floor = min(vocabulary.scores[i] for i in vocabulary.lookup.values()) - sentence_pieces.BYTE_PENALTY
    rng = random.Random(4)
    texts = ["".join(rng.choice(["the ", " ", "  ", "é", "中文", "字", "abc", "\n", "€", "tion"]) for _ in range(rng.randint(0, 90))) for _ in range(80)]
    encoded = sentence_pieces.encode_column(pa.array(texts), vocabulary)
    for text, ids in zip(texts, encoded.to_pylist()):
        line = b" " + text.encode() if text else b""
        best = [0.0]
        for end in range(1, len(line) + 1):
            ways = [best[s] + vocabulary.scores[vocabulary.lookup[line[s:end]]] for s in range(end) if line[s:end] in vocabulary.lookup]
            best.append(max([best[-1] + floor, *ways]))
        single = set(vocabulary.byte_ids.tolist())
        assert sum(floor if i in single else vocabulary.scores[i] for i in ids) == pytest.approx(best[-1])
    long = ["".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(300_000)), "a" * 50_000]
    assert sentence_pieces.decode_column(sentence_pieces.encode_column(pa.array(long), vocabulary), vocabulary).to_pylist() == long


def test_words_are_segmented_once_for_all_blocks(monkeypatch):
    vocabulary = sentence_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Made up: enough words of equal length to be searched together, and some that are searched singly.
    texts = pa.array([" ".join(f"mot{i:03d}" for i in range(100)), "une école", None, "", "x" * 60])
    known = sentence_pieces.KnownWords()
    first = sentence_pieces.encode_column(texts, vocabulary, known)
    assert first.to_pylist() == sentence_pieces.encode_column(texts, vocabulary).to_pylist()
    with monkeypatch.context() as patch:
        for search in ("best_pieces", "best_pieces_of_one"):
            patch.setattr(sentence_pieces, search, None)
        assert sentence_pieces.encode_column(texts, vocabulary, known).to_pylist() == first.to_pylist()
    monkeypatch.setattr(sentence_pieces, "KEPT_BYTES", 1000)
    small = sentence_pieces.KnownWords()
    assert sentence_pieces.encode_column(texts, vocabulary, small).to_pylist() == first.to_pylist()
    assert len(small) < 5
