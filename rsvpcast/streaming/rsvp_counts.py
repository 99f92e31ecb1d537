"""Live RSVP counts per event and attend_type.

Distinct RSVP triples are kept in streaming state, so a repeated line never
counts twice, even across micro-batches and restarts; each micro-batch emits the
counts that changed. The state holds every distinct triple, partitioned across
executors; a RocksDB state store keeps it off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.operators.decode import decode_topic


def rsvp_count_updates(attendee_stream: DataFrame) -> DataFrame:
    """Streaming (event_id, attend_type, attend_count) in update mode."""
    triples = decode_topic(attendee_stream, "event_attendees", keep=[]).dropDuplicates(
        ["event_id", "user_id", "attend_type"]
    )
    return triples.groupBy("event_id", "attend_type").agg(F.count(F.lit(1)).alias("attend_count"))


def latest_counts(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted value per key from batch-tagged update rows."""
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in updates.columns if c not in keys]),
                                               F.col("batch_id")).alias("v")).select(*keys, "v.*").drop("batch_id")
