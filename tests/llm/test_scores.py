"""Chat digests, learned models and the whole pipeline: plain-Python figures, held-out quality, odd rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lyceum.llm import chat_format, decontamination, jobs, language_id, ppm, toxicity, word_scores
from lyceum.llm.texts import text_bytes

# Made up: repeated, null, blank and letterless texts.
TEXTS = ["The cat sat", "the CAT", None, "", " \n", "12 + 7", "unseen words here", "The cat sat"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, lang string")


def test_conversations_are_digested_in_order(spark):
    # Made up: turns out of order, a null role, null text, a repeated row and the template's own marks.
    turns = [(1, 2, "assistant", "b </turn>\n"), (1, 1, "user", "### a"), (2, None, None, None), (3, 1, "assistant", "é"),
             (3, 1, "assistant", "é")]
    chats = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("segment", F.lit("s"))
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.render_conversations(chats)).collect()}
    expected = {1: [("user", "### a"), ("assistant", "b </turn>\n")], 2: [("", "")], 3: [("assistant", "é")] * 2}
    assert got.keys() == expected.keys()
    for key, parts in expected.items():
        learned = "".join(text for role, text in parts if role == "assistant")
        assert got[key]["n_turns"] == len(parts) and got[key]["loss_chars"] == len(learned)
        assert got[key]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in parts).encode()).hexdigest()
        assert got[key]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_word_scores_follow_the_formula(odd):
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, words in tokens.items() if i < 6 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    for row in word_scores.score(odd, "doc_id < 6").collect():
        words = tokens[row["doc_id"]]
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert row["base_score"] == pytest.approx(expected)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)


def test_context_model_prefers_what_it_has_seen(odd):
    scores = {r["doc_id"]: r["score"] for r in ppm.score(odd, "doc_id < 6").collect()}
    assert scores[0] == scores[7] and scores[2] == scores[3] and all(s < 0 for s in scores.values())
    assert scores[0] / len(TEXTS[0]) > scores[6] / len(TEXTS[6])


def test_context_model_is_one_trie(spark, odd, monkeypatch):
    # Made up: random letters in many small blocks and groups, one long text, and the odd rows above.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abc é漢", k=size)) for size in [*range(40), 300_000]] + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(ppm, "GROUP_STRINGS", 500)
    got = {r["doc_id"]: r["score"] for r in ppm.score(docs, "doc_id % 2 = 0").collect()}
    trie = ppm.Trie(*np.unique(ppm.byte_strings(*text_bytes(pa.array(texts[::2])))[0], return_counts=True))
    expected = [trie.log10(ppm.byte_strings(*text_bytes(pa.array([text], pa.string())))[0]).sum() for text in texts]
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected)
    nothing = {r["doc_id"]: r["score"] for r in ppm.score(odd, "false").collect()}
    assert nothing[0] - nothing[3] == pytest.approx(11 * math.log10(0.5 / 255))


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    held_out = jobs.document_languages(spark, folder).where("held_out AND lang_pred != 'und'").join(known, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_toxic_documents_score_higher_when_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IN (0, 1)")
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == kind] for kind in (1, 0))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert wins / (len(bad) * len(good)) > 0.9


def test_odd_and_missing_rows(spark, odd):
    model = language_id.train(odd.where("doc_id < 2"))
    languages = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd, model).collect()}
    assert languages == {i: "en" if i in (0, 1, 6, 7) else "und" for i in range(8)}
    none = odd.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["lang_pred"] for r in language_id.identify(odd, language_id.train(none)).collect()} == {"und"}
    assert toxicity.score(odd, toxicity.train(odd, labels)).count() == 8
    assert language_id.identify(none, model).count() == toxicity.score(none, toxicity.train(none, labels)).count() == 0
    assert ppm.score(none, "true").count() == 0
    benchmark = odd.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_leaks(none, benchmark).count() == decontamination.find_leaks(odd, benchmark.where("false")).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    # Made up: a text, its copy in capitals, a near copy, a benchmark item inside another text, and odd rows.
    # The words have little in common, so that only the text with the item is within a fifth of edits of it.
    words = ["".join(chr(97 + b % 26) for b in hashlib.sha256(str(i).encode()).digest()[:7]) for i in range(240)]
    text, item = " ".join(words[:120]), " ".join(words[130:150])
    near = text.replace(words[60], "changed")
    texts = [text, text.upper(), near, f"before this {item} and after", " ".join(words[160:]), None, "", "123"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 4 in kept and len(kept) == 2 and kept - {4} <= {0, 1, 2}
