"""Warehouse tables as folders of Parquet segments with commit markers.

A table is a folder of segments ``<seq>-<base|add>-<id>``.  Spark's output
committer writes ``_SUCCESS`` into a segment only after the whole write job
has committed, so a segment without it (a write that failed or was stopped)
is ignored.  A table's rows are its latest committed ``base`` segment plus
every committed ``add`` segment after it, and of each named part (``part_<name>``)
the latest segment after it.  Appends add a segment; a full
replacement writes a new base, so readers switch to the new rows only once
they are completely written and the old rows stay readable until then.
One writer per warehouse is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _listing(self, name: str) -> list[tuple[int, str, str, bool]]:
        folder = self._path(self._dir(name))
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            if not status.isDirectory():
                continue
            seg = status.getPath().getName()
            parts = seg.split("-", 2)
            if len(parts) != 3 or not parts[0].isdigit():
                continue
            done = self._fs.exists(self._path(f"{self._dir(name)}/{seg}/_SUCCESS"))
            out.append((int(parts[0]), parts[1], seg, done))
        return sorted(out)

    def segments(self, name: str) -> list[str]:
        """Committed segments that make up the table now."""
        committed = [(seq, kind, seg) for seq, kind, seg, done in self._listing(name) if done]
        bases = [i for i, (_, kind, _) in enumerate(committed) if kind == "base"]
        now = committed[bases[-1] if bases else 0:]
        latest = {kind: seg for _, kind, seg in now}
        return [f"{self._dir(name)}/{seg}" for _, kind, seg in now if not kind.startswith("part_") or latest[kind] == seg]

    def exists(self, name: str) -> bool:
        return bool(self.segments(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        paths = self.segments(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, name: str, df: DataFrame, kind: str) -> str:
        listing = self._listing(name)
        seq = (listing[-1][0] + 1) if listing else 1
        path = f"{self._dir(name)}/{seq:08d}-{kind}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> str:
        return self._write(name, df, "add")

    def replace(self, name: str, df: DataFrame) -> str:
        return self._write(name, df, "base")

    def replace_part(self, name: str, part: str, df: DataFrame) -> str:
        """Replace what an earlier call stored as ``part``; all other rows stay in their own files."""
        return self._write(name, df, "part_" + re.sub("[^A-Za-z0-9]", "_", part))
