"""Decoders of message logs into typed rows, one distributed job per topic.

A message log has one row per message: ``topic_partition``, ``record_offset``,
``arrived_at``, ``record_key`` and ``value``. The same decoders serve a batch
read and every micro-batch of a stream. Messages whose value is NULL or has too
few fields are rejects; extra fields are ignored; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.functions.text import field, field_count, pack_common_words, split_fields

MESSAGE_ID = ["topic_partition", "record_offset"]


def with_fields(log: DataFrame) -> DataFrame:
    """Adds ``fields`` (the split line) and ``field_count`` (NULL for a NULL value)."""
    fields = split_fields("value")
    return log.withColumn("fields", fields).withColumn("field_count", field_count(F.col("fields")))


def accepted(log: DataFrame, min_fields: int) -> DataFrame:
    """Messages that decode: a non-NULL value with at least ``min_fields`` fields."""
    return with_fields(log).filter(F.col("field_count") >= min_fields)


def rejected(log: DataFrame, min_fields: int) -> DataFrame:
    """Messages that do not decode: a NULL value or fewer than ``min_fields`` fields."""
    df = with_fields(log)
    return df.filter(F.col("field_count").isNull() | (F.col("field_count") < min_fields))


def named_fields(fields: Column, names: list[str]) -> list[Column]:
    return [field(fields, i).alias(name) for i, name in enumerate(names)]


def decode_topic(log: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Decodes the accepted messages of a topic; ``keep`` lists log columns to carry."""
    names, min_fields = schemas.TOPICS[topic]
    keep = MESSAGE_ID if keep is None else keep
    df = accepted(log, min_fields)
    extra: list[Column] = []
    if topic == "events":
        extra = [pack_common_words("value").alias("common_words")]
    return df.select(*keep, *named_fields(F.col("fields"), names), *extra)


def decode_users(log: DataFrame) -> DataFrame:
    """users: user_id, locale, birth_year, gender, joined_at, location, time_zone."""
    return decode_topic(log, "users")


def decode_user_friends(log: DataFrame) -> DataFrame:
    """user_friends: one directed edge (user_id, friend_id) per line."""
    return decode_topic(log, "user_friends")


def decode_events(log: DataFrame) -> DataFrame:
    """events: nine named fields plus the packed word counts."""
    return decode_topic(log, "events")


def decode_event_attendees(log: DataFrame) -> DataFrame:
    """event_attendees: one RSVP (event_id, user_id, attend_type) per line."""
    return decode_topic(log, "event_attendees")


def decode_train(log: DataFrame) -> DataFrame:
    """train: a labelled pair (user_id, event_id, invited, time_stamp, interested)."""
    return decode_topic(log, "train")


def decode_requests(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scoring requests: the 113 named fields, NULL where a short line lacks them.

    Every message with a non-NULL value is a request; nothing is de-duplicated.
    """
    keep = MESSAGE_ID if keep is None else keep
    df = with_fields(log).filter(F.col("value").isNotNull())
    return df.select(*keep, *named_fields(F.col("fields"), schemas.REQUEST_FIELDS))


def topic_rejects(log: DataFrame, topic: str) -> DataFrame:
    """Quarantine rows of one topic: topic, message id, value as sent, field count."""
    _, min_fields = schemas.TOPICS[topic]
    return rejected(log, min_fields).select(
        F.lit(topic).alias("topic"),
        *MESSAGE_ID,
        "value",
        F.col("field_count").cast("int").alias("field_count"),
    )
