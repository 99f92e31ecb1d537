"""Publishing of records as key/value messages."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpcast.functions.text import SEPARATOR


def to_messages(df: DataFrame, fields: list[str], key: str | None = None) -> DataFrame:
    """(key, value) rows: the fields joined by commas, NULLs as empty fields."""
    value: Column = F.concat_ws(SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value.alias("value"))


def publish_topic(
    df: DataFrame, fields: list[str], topic: str | None = None, key: str | None = None,
    bootstrap_servers: str | None = None, path: str | None = None,
) -> None:
    """Writes records as messages to a Kafka topic, or appends them to the message log at ``path``.

    Offsets in a log start at the time of writing, so later messages never share one with earlier ones.
    """
    messages = to_messages(df, fields, key)
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    elif path:
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        messages.select(
            F.spark_partition_id().alias("topic_partition"), (F.lit(time.time_ns()) + row).alias("record_offset"),
            F.current_timestamp().alias("arrived_at"), F.col("key").alias("record_key"), "value",
        ).write.mode("append").parquet(path)
    else:
        raise ValueError("publish_topic needs bootstrap_servers or path")
