"""Counted tables: one row per distinct record with the number of messages that carried it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTER = "counter_value"


def counted_upsert(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Adds a batch of records (one row per message) to a counted table.

    Identical records collapse and their counters add up; a changed record is
    a new row. ``existing`` may be None for an empty table.
    """
    cols = [c for c in batch.columns if c != COUNTER]
    arrivals = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias(COUNTER))
    if existing is None:
        return arrivals
    both = existing.select(*cols, COUNTER).unionByName(arrivals)
    return both.groupBy(*cols).agg(F.sum(COUNTER).cast("long").alias(COUNTER))
