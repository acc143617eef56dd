"""Safe parsing of feed text into typed values.

Raw feeds deliver every value as text, and much of it is dirty: junk words,
thousands separators, type suffixes, impossible calendar days. These helpers
turn text into a value or NULL, never raising, and stay inside Spark's
generated code (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar day, optionally followed by "T" and a valid time of day. Patterns end in \z,
# as $ would also match before a last line break.
ISO_DAY_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
)

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Rejects "NaN", "1d", "2f", "1,234" and empty text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BLANKS = " \t\n\v\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks).

    Trimming fixed characters is several times faster than replacing a pattern.
    """
    return F.btrim(_col(c), F.lit(BLANKS))


def parse_iso_day(c: Column | str) -> Column:
    """Text such as ``2021-01-02`` or ``2021-01-02T00:00:00.000`` → DATE.

    The time of day is validated and dropped; anything else, including
    impossible days such as ``2021-02-30``, gives NULL. No time-zone shift.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number, NULL for NULL input."""
    return strip_blanks(c).rlike(DECIMAL_PATTERN)


def parse_measure(c: Column | str) -> Column:
    """Text → DOUBLE when it is a decimal number after trimming, else NULL."""
    t = strip_blanks(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def null_if_negative(c: Column | str) -> Column:
    """Negative values become NULL; zero and NULL are kept."""
    c = _col(c)
    return F.when(c >= 0, c)
