"""Joins against small lookup tables.

Only tables that are small by construction (a top-n list, a single aggregate row)
get a broadcast hint; for all others Spark chooses the join by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose row count is bounded by its construction."""
    return F.broadcast(df)
