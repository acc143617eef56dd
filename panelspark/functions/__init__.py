"""Column-level functions: safe parsing, rounding, rates and formatting."""

from panelspark.functions.formatting import (
    format_count,
    format_day,
    monday_on_or_before,
    utc_date,
    utc_hour_start,
)
from panelspark.functions.numeric import (
    capped_percent,
    clip_lower,
    clip_upper,
    rate_per_100k,
    round_half_even,
    safe_ratio_pct,
)
from panelspark.functions.parsing import (
    is_decimal_text,
    null_if_negative,
    parse_iso_day,
    parse_measure,
    strip_blanks,
)

__all__ = [
    "capped_percent",
    "clip_lower",
    "clip_upper",
    "format_count",
    "format_day",
    "is_decimal_text",
    "monday_on_or_before",
    "null_if_negative",
    "parse_iso_day",
    "parse_measure",
    "rate_per_100k",
    "round_half_even",
    "safe_ratio_pct",
    "strip_blanks",
    "utc_date",
    "utc_hour_start",
]
