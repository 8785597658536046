"""Column -> Column rules shared by the jobs.  All are native expressions."""

from lyceum.functions.text import clean_text, nullify_blank, strip_ws, title_case
from lyceum.functions.numbers import avg_half_up, lenient_number, round_half_even
from lyceum.functions.rules import (
    classify_branch,
    classify_level,
    label_key,
    month_to_semester,
    normalize_semester,
    normalize_zone,
)
from lyceum.functions.weather import rain_flag, temp_band, temp_avg_celsius, precipitation_value

__all__ = [
    "avg_half_up", "classify_branch", "classify_level", "clean_text", "label_key",
    "lenient_number", "month_to_semester", "normalize_semester", "normalize_zone",
    "nullify_blank", "precipitation_value", "rain_flag", "round_half_even", "strip_ws",
    "temp_avg_celsius", "temp_band", "title_case",
]
