"""Latest record per id.

A changed profile or event arrives as a new message with the same id. The
current record is the line with the greatest arrival time, ties going to the
greater line text in binary order. The reduction is one partial + final
aggregation of ``max(struct(arrived_at, value))``: a hot id collapses to a
single row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.functions.text import field, pack_common_words, split_fields
from rsvpcast.operators.decode import accepted


def latest_lines(log: DataFrame, min_fields: int, key_index: int = 0) -> DataFrame:
    """One row per id (field ``key_index``): ``key``, ``arrived_at``, ``value`` of its latest line."""
    df = accepted(log, min_fields).select(
        field(F.col("fields"), key_index).alias("key"), "arrived_at", "value"
    )
    latest = df.groupBy("key").agg(F.max(F.struct("arrived_at", "value")).alias("m"))
    return latest.select("key", "m.arrived_at", "m.value")


def latest_users(log: DataFrame) -> DataFrame:
    """Current profile per user_id, the seven user fields as sent."""
    names, min_fields = schemas.TOPICS["users"]
    fields = split_fields("value")
    return latest_lines(log, min_fields).select(
        *[field(fields, i).alias(n) for i, n in enumerate(names)]
    )


def latest_events(log: DataFrame) -> DataFrame:
    """Current record per event_id, in stored order, with packed word counts."""
    names, min_fields = schemas.TOPICS["events"]
    fields = split_fields("value")
    df = latest_lines(log, min_fields).select(
        *[field(fields, i).alias(n) for i, n in enumerate(names)],
        pack_common_words("value").alias("common_words"),
    )
    return df.select(*schemas.EVENT_STORED_FIELDS)
