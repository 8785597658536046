"""The chunk index after a change equals one built afresh, and only differing documents are embedded."""

from lyceum.plans.knowledge import KnowledgeIndex

SCHEMA = "doc_id long, source string, text string"


def stored(index):
    return sorted(map(tuple, index.chunks().collect()))


def test_refresh(spark, tmp_path):
    # Made up: one text per kind of change.
    long = "A sentence about the school. " * 40
    old = [(1, "a", "same"), (2, "a", "Case"), (3, None, long), (4, "a", "gone"), (5, "a", None), (6, "a", None), (7, "a", "moved")]
    new = [(1, "a", "same"), (2, "a", "case"), (3, None, "#" + long), (5, "a", None), (6, "a", " "), (7, "b", "moved"), (8, "a", long)]
    index, afresh = KnowledgeIndex(spark, f"{tmp_path}/index"), KnowledgeIndex(spark, f"{tmp_path}/afresh")
    first = {r["doc_id"]: (r["action"], r["chunks_embedded"]) for r in index.refresh(spark.createDataFrame(old, SCHEMA)).collect()}
    assert set(first) == set(range(1, 8)) and {a for a, _ in first.values()} == {"added"} and first[5][1] == 0
    documents = spark.createDataFrame(new, SCHEMA)
    got = {r["doc_id"]: (r["action"], r["chunks_embedded"]) for r in index.refresh(documents).collect()}
    assert got == {1: ("unchanged", 0), 2: ("changed", 1), 3: ("changed", first[3][1]), 4: ("removed", 0), 5: ("unchanged", 0),
                   6: ("changed", 0), 7: ("changed", 1), 8: ("added", first[3][1])}
    afresh.refresh(documents)
    assert stored(index) == stored(afresh) and len(stored(index)) == 3 + 2 * first[3][1]
    segments = index.store.segments("chunks")
    again = index.refresh(documents).collect()
    assert {(r["action"], r["chunks_embedded"]) for r in again} == {("unchanged", 0)} and index.store.segments("chunks") == segments


def test_no_documents(spark, tmp_path):
    index = KnowledgeIndex(spark, f"{tmp_path}/index")
    assert index.refresh(spark.createDataFrame([], SCHEMA)).count() == index.chunks().count() == 0
    index.refresh(spark.createDataFrame([(1, "a", "text")], SCHEMA))
    assert [r["action"] for r in index.refresh(spark.createDataFrame([], SCHEMA)).collect()] == ["removed"]
    assert index.chunks().count() == 0
