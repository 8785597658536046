"""Generic DataFrame cleaners: dates and per-column defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_dates(df: DataFrame, columns: Sequence[str], formats: Sequence[str] = ()) -> DataFrame:
    """Parse the given columns to dates; text that does not parse becomes NULL, times are dropped.

    Without ``formats`` ISO text and timestamps are accepted; otherwise each
    format is tried in order.  Columns absent from ``df`` are ignored.
    """
    out = df
    for c in columns:
        if c not in df.columns:
            continue
        col = F.col(c)
        if formats:
            parsed = F.coalesce(*[F.try_to_date(col.cast("string"), f) for f in formats])
        else:
            parsed = F.to_date(F.try_to_timestamp(col.cast("string")))
        out = out.withColumn(c, parsed)
    return out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column; defaults for columns absent from ``df`` are ignored."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(present) if present else df
