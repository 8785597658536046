"""Ordered classification rules for labels, term names and zones.

Study-plan labels are free French text.  Each rule list is tried in order on a
normalised key and the first pattern found anywhere in the key wins.  The lists
are plain data so another school can pass its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyceum.functions.text import clean_text, strip_ws, title_case

# Level rules: (regular expression searched in the key, level name), first match wins.
LEVEL_RULES: tuple[tuple[str, str], ...] = (
    (r"^4|bac|4(e?m?e?annee|eme|math|sc|tech|eco)", "4ème année (bac)"),
    (r"^1|1(e?r?e?annee|ere|eme)", "1ère année"),
    (r"^2|2(e?m?e?annee|eme|sc|eco|tech|math|gen)", "2ème année"),
    (r"^3|3(e?m?e?annee|eme|sc|eco|tech|math|gen)", "3ème année"),
)

# Branch rules: (regular expression searched in the key, branch name), first match wins.
BRANCH_RULES: tuple[tuple[str, str], ...] = (
    (r"^1", "General"),
    (r"math", "Math"),
    (r"tech", "Technique"),
    (r"eco|gestion|service", "Eco"),
    (r"sc|experimentale|^[234]", "Science"),
)

UNKNOWN = "Unknown"


def label_key(description: Column) -> Column:
    """Normalised label: cleaned text with every space and hyphen removed."""
    return F.translate(clean_text(description), " -", "")


def _classify(description: Column, rules: Sequence[tuple[str, str]]) -> Column:
    key = label_key(description)
    out = None
    for pattern, name in rules:
        cond = key.rlike(pattern)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(UNKNOWN))


def classify_level(description: Column, rules: Sequence[tuple[str, str]] = LEVEL_RULES) -> Column:
    """School level of a study-plan label; NULL or no match gives 'Unknown'."""
    return _classify(description, rules)


def classify_branch(description: Column, rules: Sequence[tuple[str, str]] = BRANCH_RULES) -> Column:
    """Branch of a study-plan label; NULL or no match gives 'Unknown'."""
    return _classify(description, rules)


def normalize_semester(name: Column) -> Column:
    """Term code from a period name: the first of the digits 1, 2, 3 found decides.

    The digit may appear anywhere, so 'Trimestre 2 2021' is S1; NULL or no
    digit gives 'Unknown'.
    """
    return (
        F.when(name.contains("1"), F.lit("S1"))
        .when(name.contains("2"), F.lit("S2"))
        .when(name.contains("3"), F.lit("S3"))
        .otherwise(F.lit(UNKNOWN))
    )


NO_DESCRIPTION = "No description"


def normalize_zone(description: Column) -> Column:
    """Display form of a zone description.

    NULL, blank, 'nan' or 'none' (any case) become 'No description'; anything
    else is stripped and title-cased run by run of letters.
    """
    s = strip_ws(description)
    placeholder = description.isNull() | (s == "") | F.lower(s).isin("nan", "none")
    return F.when(placeholder, F.lit(NO_DESCRIPTION)).otherwise(title_case(s))


def month_to_semester(month: Column) -> Column:
    """Term code of a calendar month: Sep-Dec S1, Jan-Mar S2, the rest S3."""
    return (
        F.when(month.isin(9, 10, 11, 12), F.lit("S1"))
        .when(month.isin(1, 2, 3), F.lit("S2"))
        .otherwise(F.lit("S3"))
    )
