"""Cargo quantity conversions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard API gravity relation: specific gravity = 141.5 / (API + 131.5);
# one barrel is 0.158987 cubic metres, so barrels per tonne is
# (API + 131.5) / (141.5 * 0.158987).
SG_NUMERATOR = Decimal("141.5")
API_OFFSET = Decimal("131.5")
M3_PER_BARREL = Decimal("0.158987")


def api_to_barrels_per_tonne(api: Column | str) -> Column:
    """Barrels per tonne from API gravity, rounded half away from zero to 6 places."""
    a = (F.col(api) if isinstance(api, str) else api).cast("decimal(18,6)")
    denom = F.lit(SG_NUMERATOR * M3_PER_BARREL).cast("decimal(10,7)")
    return F.round((a + F.lit(API_OFFSET).cast("decimal(4,1)")) / denom, 6).cast("decimal(18,6)")
