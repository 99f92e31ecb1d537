"""Sliding-window counts over a stream.

Windows are ``[s, s + length)`` for every ``s`` that is a multiple of
``slide`` since the epoch; a record counts in every window holding its time.
With ``late_after`` unset no record is dropped as late and the per-window
state (one count per window) is kept; setting it adds a watermark that lets old
windows be evicted. Equal length and slide give tumbling windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sliding_window(
    stream: DataFrame,
    time_col: str = "arrived_at",
    length: str = "5 minutes",
    slide: str = "2 minutes",
    late_after: str | None = None,
) -> DataFrame:
    """Count of records per window: window_start, window_end, records."""
    df = stream.withWatermark(time_col, late_after) if late_after else stream
    grouped = df.groupBy(F.window(time_col, length, slide).alias("w"))
    return grouped.agg(F.count(F.lit(1)).alias("records")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records"
    )
