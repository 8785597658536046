"""Number parsing and the two rounding rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyceum.functions.text import strip_ws

# A plain decimal number: optional sign, digits with optional fraction or a
# leading '.', optional exponent.  Hex floats, NaN, 'd'/'f' suffixes are not numbers.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_number(col: Column) -> Column:
    """Parse typed text as a double: ',' counts as '.', white space around is ignored.

    Anything that is not a plain decimal number gives NULL, so the parse never
    fails a job under ANSI mode.
    """
    text = strip_ws(F.regexp_replace(col, ",", "."))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round a double to ``places`` with halves to even on the scaled value."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def avg_half_up(col: Column | str, places: int = 2, precision: int = 5) -> Column:
    """Mean of a decimal column rounded half away from zero.

    Spark averages a DECIMAL(p, s) into a DECIMAL with 4 more places, rounded
    half up; rounding that again to ``places`` gives the report figures.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(c), places).cast(f"decimal({precision},{places})")
