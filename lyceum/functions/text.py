"""Text rules: Unicode-aware stripping, accent folding and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces included).
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_WS, "")


def nullify_blank(col: Column) -> Column:
    """NULL when the text is empty or only white space, otherwise the text."""
    return F.when(strip_ws(col) != "", col)


def clean_text(col: Column) -> Column:
    """Strip, lower-case, and fold è é ê to e and à â to a; nothing else changes."""
    return F.translate(F.lower(strip_ws(col)), "èéêàâ", "eeeaa")


def title_case(col: Column) -> Column:
    """Capitalise each maximal run of letters (any script), lower-case the rest of it.

    ``el-menzah`` gives ``El-Menzah`` and ``2eme`` gives ``2Eme``; characters
    that are not letters are kept as they are.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))
