"""Weather readings: Fahrenheit to Celsius, precipitation, rain flag, band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyceum.functions.numbers import lenient_number, round_half_even

COLD_BELOW_C = 10.0
HOT_ABOVE_C = 27.0


def temp_avg_celsius(temp_avg_f: Column) -> Column:
    """(F - 32) * 5 / 9 rounded to 2 places, halves to even; NULL if unparsable."""
    f = lenient_number(temp_avg_f)
    return round_half_even((f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0), 2)


def precipitation_value(precipitation: Column) -> Column:
    """Parsed precipitation, 0 when NULL or unparsable."""
    return F.coalesce(lenient_number(precipitation), F.lit(0.0))


def rain_flag(precipitation: Column) -> Column:
    """1 when there was any precipitation, else 0."""
    return F.when(precipitation > 0, F.lit(1)).otherwise(F.lit(0))


def temp_band(temp_c: Column, cold_below: float = COLD_BELOW_C, hot_above: float = HOT_ABOVE_C) -> Column:
    """'Cold' below 10 C, 'Hot' above 27 C, otherwise (NULL included) 'Mild'."""
    return (
        F.when(temp_c < cold_below, F.lit("Cold"))
        .when(temp_c > hot_above, F.lit("Hot"))
        .otherwise(F.lit("Mild"))
    )
