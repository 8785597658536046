"""Surrogate keys, first-row selection and the stored warehouse's load rules."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lyceum.operators.keys import dense_keys, distributed_dense_keys, first_per_key
from lyceum.plans.storage import TableStore
from lyceum.plans.warehouse import Warehouse
from lyceum.sources.school import SchoolSources


def test_distributed_keys_equal_global_numbering(spark):
    df = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5003).alias("k")).distinct()
    a = {r["k"]: r["sk"] for r in distributed_dense_keys(df, ["k"], "sk", start=11, partitions=7).collect()}
    b = {r["k"]: r["sk"] for r in dense_keys(df, ["k"], "sk", start=11).collect()}
    assert a == b


def test_first_per_key_orders_nulls_first(spark):
    df = spark.createDataFrame([("d", "b", "x"), ("d", None, "y"), ("d", "a", "z"), ("e", "c", None)],
                               "k string, o string, rest string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [("d", None, "y"), ("e", "c", None)]


def test_failed_replacement_keeps_old_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    bad = spark.range(3).select(F.raise_error(F.lit("stop")).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [r["x"] for r in store.read("t", bad.schema).collect()] == [1]


def test_reload_adds_nothing_and_keys_stay(spark, data_dir):
    src = SchoolSources(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.ensure_tables()
    early = src.with_table("grids", src.grids.where(F.col("created_on") < F.lit("2020-01-01").cast("timestamp_ntz")))
    wh.load_grades(early)
    first = {(r[0], r[1]): r[2] for r in wh.dimension_members().collect()}
    wh.load_grades(src)
    second = {(r[0], r[1]): r[2] for r in wh.dimension_members().collect()}
    assert all(second[k] == v for k, v in first.items())
    for dim in {d for d, _ in second}:
        keys = sorted(v for (d, _), v in second.items() if d == dim)
        assert keys == list(range(1, len(keys) + 1))
        old_max = max([v for (d, _), v in first.items() if d == dim], default=0)
        new = sorted((nk for (d, nk), v in second.items() if d == dim and (d, nk) not in first))
        assert [second[(dim, nk)] for nk in new] == list(range(old_max + 1, old_max + 1 + len(new)))
    counts = {r[0]: r[1] for r in wh.row_counts().collect()}
    wh.load_grades(src)
    assert {r[0]: r[1] for r in wh.row_counts().collect()} == counts


def test_load_report_counts_reads_and_writes(spark, data_dir):
    src = SchoolSources(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.ensure_tables()
    wh.load_grades(src)
    report = {(r["kind"], r["table_name"]): r["rows"] for r in wh.load_report().collect()}
    assert report[("read", "grid_lines")] == src.grid_lines.count()
    assert report[("written", "fact_performance")] == wh.table("fact_performance").count()
    assert report[("written", "dim_year")] == wh.table("dim_year").count()


def test_distributed_keys_are_dense_over_stored_rows(spark, tmp_path):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("oid"), F.repeat(F.lit("x"), 50).alias("pad"), "id")
    rows.write.parquet(str(tmp_path / "rows"))
    keyed = distributed_dense_keys(spark.read.parquet(str(tmp_path / "rows")), ["oid"], "sk").orderBy("oid").select("sk").collect()
    assert [r["sk"] for r in keyed] == list(range(1, 20_001))
