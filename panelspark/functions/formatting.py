"""Display formatting of values and dates, and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.numeric import round_half_even

# Date text forms: the stored day, and the form the feeds deliver.
DAY_FORMAT = "yyyy-MM-dd"
FEED_DAY_FORMAT = "yyyy-MM-dd'T'00:00:00.000"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_day(c: Column | str, feed_form: bool = False) -> Column:
    """DATE → ``YYYY-MM-DD`` or the feed's ``YYYY-MM-DDT00:00:00.000``."""
    return F.date_format(_col(c), FEED_DAY_FORMAT if feed_form else DAY_FORMAT)


def format_count(c: Column | str) -> Column:
    """Whole number with a comma every three digits; NULL and zero give ``N/A``."""
    v = round_half_even(_col(c), 0)
    return F.when(v.isNull() | (v == 0), F.lit("N/A")).otherwise(F.format_number(v, 0))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """TIMESTAMP truncated to the start of its UTC hour, session-zone independent."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def monday_on_or_before(day: Column | str) -> Column:
    """The Monday on or before a DATE (weeks start on Monday)."""
    day = _col(day)
    # dayofweek: 1 = Sunday … 7 = Saturday; days since Monday = (dow + 5) % 7
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
