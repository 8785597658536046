"""Corpus operators on small tables, against brute force, with odd rows."""

import os
import random

import pytest

from lyceum.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    repeated_passages,
    sentence_pieces,
    sharding,
    toxicity,
    word_scores,
)

SCHEMA = "doc_id long, text string, row string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: random word texts with copies, near copies, odd rows and columns named as the operators' own."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(12)]
    near = texts[0].split(" ")
    near[3] = "changed"
    texts += [texts[1], texts[1].upper().replace("É", "é"), " ".join(near), None, "", " ", "one two", "!!! 12"]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(5, texts[5], "x", "y")], SCHEMA).cache()


def test_exact_copies(docs):
    rows = {r["doc_id"]: r for r in exact_dedup.copy_groups(docs).collect()}
    assert rows[1]["keep_id"] == 13 and rows[1]["group_size"] == 3 and not rows[1]["kept"] and rows[13]["kept"]
    assert rows[15]["keep_id"] == 16 and rows[0]["group_size"] == 1
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == 17


def workers_of_a_task(plan):
    """The most Python steps that a task runs side by side, each in a worker of its own."""
    most = count = 0
    for line in plan.splitlines():
        count = 0 if "Exchange" in line or "Union" in line or "Scan" in line else count + ("ArrowEvalPython" in line or "MapInArrow" in line)
        most = max(most, count)
    return most


def test_dropping_copies_needs_one_worker_a_task(docs):
    plan = exact_dedup.drop_copies(docs)._jdf.queryExecution().executedPlan().toString()
    assert workers_of_a_task(plan) == 1


def test_near_copies(docs):
    rows = {r["doc_id"]: r for r in near_dedup.near_groups(docs).collect()}
    assert [rows[i]["component_id"] for i in (0, 14, 1, 12, 13, 15, 16, 2)] == [0, 0, 1, 1, 1, 15, 16, 2]
    assert near_dedup.drop_near_copies(docs).columns == docs.columns


def test_similar_signatures_meet_whatever_else_shares_their_bucket(spark, monkeypatch):
    # Made up: one bucket of 150 pairs with a tenth of the signature changed; different pairs have next to nothing in common.
    rng = random.Random(3)
    size, rows = near_dedup.BANDS * near_dedup.ROWS, []
    for i in range(150):
        one = rng.randbytes(size)
        rows += [(i, [7], one), (i + 150, [7], rng.randbytes(size // 10) + one[size // 10:])]
    texts = spark.createDataFrame(rows, "id long, bands array<long>, signature binary")
    for block in (near_dedup.BLOCK, 40):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        found = {r["node"]: r["component"] for r in near_dedup.neighbourhoods(texts).collect()}
        assert found == {i: i % 150 for i in range(300)}


def test_shards_are_balanced_and_gapless(docs):
    rows = sharding.assign_shards(docs, 4).collect()
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 4) <= max(r["size"] for r in rows)


def test_repeated_passages(docs):
    raw = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    size, seen = repeated_passages.LENGTH, {}
    for _, text in raw:
        for i in range(len(text) - size + 1):
            seen[text[i:i + size]] = seen.get(text[i:i + size], 0) + 1
    got = {r["doc_id"]: r["kept"] for r in repeated_passages.remove_repeats(docs).collect()}
    for doc_id, text in raw:
        gone = {j for i in range(len(text) - size + 1) if seen[text[i:i + size]] > 1 for j in range(i, i + size)}
        assert bytes(got[doc_id]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_repeated_passages_are_searched_in_small_blocks(spark, monkeypatch):
    # Made up: 40 texts of 50,000 letters.  A worker keeps the memory of its largest block.
    rng = random.Random(4)
    texts = spark.createDataFrame([(i, "".join(rng.choices("abcdefgh ", k=50_000))) for i in range(40)], "id long, text string")
    sizes = []
    whole = repeated_passages.repeated_slots

    def slots(source, rows, read, **more):
        batches = source.toArrow().to_batches()
        sizes.extend(len(b.column(0)[0].as_py()) // 8 for b in read(iter(batches)))
        return whole(source, rows, read=read, **more)

    monkeypatch.setattr(repeated_passages, "repeated_slots", slots)
    assert repeated_passages.repeated_spans(texts).count() == 0
    assert len(sizes) >= 8 and max(sizes) < 20_000


def test_edited_benchmark_item_is_found(spark, docs):
    item = docs.where("doc_id = 4").first()["text"][:200]
    benchmark = spark.createDataFrame([(7, item.replace("a", "", 3)), (8, None), (9, "zq " * 30)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(4, 7, 3)]


def test_benchmark_items_need_no_unchanged_words(spark):
    # Made up: items with every sixth byte replaced, an item of one long word, and one without spaces in Chinese letters.
    rng = random.Random(8)
    items = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40)) for _ in range(40)]
    edited = ["".join("x" if i % 6 == 2 else c for i, c in enumerate(t)) for t in items]
    items += ["donaudampfschifffahrtsgesellschaft", "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(30))]
    texts = [f"before it {t} and after" for t in edited + [items[40]]] + [f"{items[41][::-1]}{items[41]}{items[40]}"]
    leaks = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items[:40])), "item_id long, text string"))
    assert len({r["doc_id"] for r in leaks.where("doc_id = item_id").collect()}) >= 38
    leaks = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items))[40:], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(40, 40), (41, 40), (41, 41)}


def test_piece_encoding_round_trip(docs):
    vocabulary = sentence_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentence_pieces.encode(docs, vocabulary)
    rows = sentence_pieces.decode(encoded, vocabulary).select("row.doc_id", "decoded").collect()
    source = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == 21 and all(r["decoded"] == source[r["doc_id"]] for r in rows)


def test_seed_terms_and_exceptions():
    automaton = toxicity.ToxicityModel({"stupid": 4.0, "clown": 4.0}).automaton()
    # Made up: disguised insults.
    assert all(toxicity.matched_weight(t, automaton) > 0 for t in ("you 5tup1d", "ѕtupid!", "a clown"))
    assert not any(toxicity.matched_weight(t, automaton) for t in ("a clown fish", "", None, "unstupidly"))


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.copy_groups(none).count() == near_dedup.near_groups(none).count() == 0
    assert sharding.assign_shards(none, 4).count() == repeated_passages.remove_repeats(none).count() == 0
    assert word_scores.score(none, "true").count() == 0
