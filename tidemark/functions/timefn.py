"""Time arithmetic on ``timestamp_ntz`` values, exact and time-zone independent.

Gaps are computed in integer microseconds. A day gap rounded to 4 places is
counted in units of 1e-4 day (8.64 s), rounding half away from zero, which is
what decimal rounding of the exact quotient gives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
UNIT_US = DAY_US // 10_000  # 1e-4 day
HALF_UNIT_US = UNIT_US // 2

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def midnight(c: Column | str) -> Column:
    """A date (or timestamp) as a ``timestamp_ntz`` at midnight of that day."""
    return F.to_timestamp_ntz(F.to_date(_col(c)).cast("string"))


def micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (or a date at midnight)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def from_micros(c: Column | str) -> Column:
    """Inverse of :func:`micros`."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(_EPOCH))


def rounded_day_units(gap_us: Column | str) -> Column:
    """A signed microsecond gap in 1e-4 day units, rounded half away from zero."""
    g = _col(gap_us)
    q = F.floor((F.abs(g) + F.lit(HALF_UNIT_US)) / F.lit(UNIT_US)).cast("bigint")
    return F.when(g.isNull(), F.lit(None).cast("bigint")).when(g < 0, -q).otherwise(q)


def units_to_days(units: Column | str) -> Column:
    """1e-4 day units as ``decimal(18,4)`` days."""
    return (_col(units).cast("decimal(18,0)") / F.lit(10_000)).cast("decimal(18,4)")


def days_rounded(start: Column | str, end: Column | str) -> Column:
    """Signed days from ``start`` to ``end``, rounded to 4 places, as ``decimal(18,4)``."""
    return units_to_days(rounded_day_units(micros(end) - micros(start)))
