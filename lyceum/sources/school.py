"""Declared schemas and readers for the school records extracts.

Every source is read with its schema declared up front, so a drifting file
fails loudly instead of silently changing types, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, FloatType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


SCHEMAS: dict[str, StructType] = {
    "zones": StructType(_strings("oid", "description")),
    "school_years": StructType(_strings("oid", "description")),
    "school_periods": StructType(_strings("oid", "name", "current_school_year")),
    "study_plans": StructType(_strings("oid", "school_level", "description")),
    "subjects": StructType(_strings("oid", "description", "description2")),
    "weather_days": StructType(_strings(
        "weather_date", "weather_condition", "temp_max_f", "temp_min_f", "temp_avg_f",
        "precipitation", "weather_description")),
    "students": StructType(_strings("oid", "matricule", "zone", "full_name_arab", "status")),
    "grids": StructType(_strings("oid", "school_level", "school_year_period", "content", "title")
                        + [StructField("created_on", TimestampNTZType())]),
    "grid_lines": StructType(_strings("oid", "content_evaluation_grid", "student", "note")
                             + [StructField("modified_on", TimestampNTZType())]),
    "presence_journal": StructType(_strings("oid", "student")
                                   + [StructField("start", TimestampNTZType()),
                                      StructField("recorded_at", TimestampNTZType())]),
    "holidays": StructType([StructField("oid", StringType()), StructField("first_day", DateType()),
                            StructField("last_day", DateType()), StructField("name", StringType()),
                            StructField("listed_on", TimestampNTZType())]),
    "grid_staff": StructType(_strings("grid", "teacher", "school_class")),
    "enrolments": StructType(_strings("oid", "student", "school_class")
                             + [StructField("enrolled_on", DateType()), StructField("left_on", DateType())]),
    "questions": StructType([StructField("question_id", LongType()),
                             StructField("asked_at", TimestampNTZType()),
                             StructField("question", StringType())]),
    "replies": StructType([StructField("reply_id", LongType()),
                           StructField("generated_at", TimestampNTZType()),
                           StructField("content", StringType())]),
    "documents": StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                             StructField("lang", StringType()), StructField("source", StringType()),
                             StructField("n_chars", LongType())]),
    "embeddings": StructType([StructField("vec_id", LongType()),
                              StructField("embedding", ArrayType(FloatType())),
                              StructField("label", IntegerType())]),
}

# Reference extracts whose size is fixed by the school, not by its history (tens to about a
# thousand rows).  They are read as one partition, so their de-duplication and key numbering
# run without a shuffle.
FIXED_SIZE_TABLES = ("zones", "school_years", "school_periods", "study_plans", "subjects", "weather_days")

GRADE_TABLES = ("grid_lines", "grids", "study_plans", "school_years", "school_periods", "subjects")
ATTENDANCE_TABLES = ("presence_journal", "students", "zones", "weather_days")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.<fmt>`` with its declared schema.

    ``fmt`` may be any file source Spark knows (parquet, orc, json, csv).
    """
    reader = spark.read.schema(SCHEMAS[name]).options(**(options or {}))
    return reader.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict[str, str], partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a source table over JDBC and cast it to the declared schema.

    Give ``partition_column`` and bounds to read in parallel slices.
    """
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_journal(raw: DataFrame) -> DataFrame:
    """Journal rows usable for attendance: both student and start present.

    Adds ``session_date``, the calendar date of the session start.
    """
    return (raw.where(F.col("student").isNotNull() & F.col("start").isNotNull())
            .withColumn("session_date", F.to_date("start")))


@dataclass
class SchoolSources:
    """The raw extracts of one school, read lazily from a folder of tables."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        df = self.overrides[name] if name in self.overrides else read_table(self.spark, self.root, name, self.fmt)
        return df.coalesce(1) if name in FIXED_SIZE_TABLES else df

    def with_table(self, name: str, df: DataFrame) -> "SchoolSources":
        """A copy whose ``name`` table is ``df`` (for example a filtered extract)."""
        return SchoolSources(self.spark, self.root, self.fmt, {**self.overrides, name: df})

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def _blank_to_null(col: str) -> F.Column:
    """NULL for empty or space-only text (a database's NULLIF(c, '') ignores trailing spaces)."""
    return F.when(F.rtrim(F.col(col)) != "", F.col(col)).alias(col)


def scan_students(raw: DataFrame) -> DataFrame:
    """Pupils with empty registration number, zone and name turned into NULL."""
    return raw.select("oid", _blank_to_null("matricule"), _blank_to_null("zone"), _blank_to_null("full_name_arab"),
                      "status")


def scan_zones(raw: DataFrame) -> DataFrame:
    """Zones with an empty description turned into NULL."""
    return raw.select("oid", _blank_to_null("description"))


def scan_content(raw: DataFrame) -> DataFrame:
    """Subjects with both descriptions as text."""
    return raw.select("oid", F.col("description").cast("string"), F.col("description2").cast("string"))


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """A weather cache stored as a JSON array of daily entries.

    Every field is read as text, so readings such as ``78,1`` survive and are
    parsed later by the lenient number rule.
    """
    return spark.read.schema(SCHEMAS["weather_days"]).option("multiLine", True).json(path)


# Knowledge files: Markdown or text, suffix in any case.
DOCUMENT_GLOB = "{*.[mM][dD],*.[tT][xX][tT]}"


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Markdown or text file below ``folder``: (source, text).

    ``source`` is the file's path relative to ``folder``.  A missing folder
    gives no rows.  Files whose name starts with '_' or '.' are skipped, as
    Spark's file sources do.
    """
    base = folder.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], "source string, text string")
    qualified = fs.makeQualified(path).toString().rstrip("/")
    raw = spark.read.text(base, wholetext=True, recursiveFileLookup=True, pathGlobFilter=DOCUMENT_GLOB)
    rel = F.regexp_replace(F.col("_metadata.file_path"), "^" + re.escape(qualified) + "/", "")
    return raw.select(rel.alias("source"), F.col("value").alias("text"))
