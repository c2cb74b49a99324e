"""Text normalisation used on both sides of every dictionary lookup."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Upper-case text with spaces (only spaces) removed at both ends."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
