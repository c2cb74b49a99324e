"""Column expressions shared by the plans (all built from Spark functions)."""

from tidemark.functions.text import norm
from tidemark.functions.timefn import (
    DAY_US,
    HOUR_US,
    days_rounded,
    from_micros,
    micros,
    midnight,
    rounded_day_units,
)
from tidemark.functions.quantities import api_to_barrels_per_tonne

__all__ = [
    "DAY_US",
    "HOUR_US",
    "api_to_barrels_per_tonne",
    "days_rounded",
    "from_micros",
    "micros",
    "midnight",
    "norm",
    "rounded_day_units",
]
