"""Readers of stored tables and of the event word-count export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.schemas import WORD_COUNT_FIELDS

# Descriptive columns of the word-count export that clustering does not use.
EVENT_WORD_DESCRIPTIVE = ["user_id", "start_time", "city", "state", "zip", "country", "lat", "lng"]


def read_table(spark: SparkSession, location: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """A stored table: a path for file formats, a catalog name for ``fmt='table'``."""
    if fmt == "table":
        return spark.table(location)
    return spark.read.format(fmt).options(**(options or {})).load(location)


def read_event_words(spark: SparkSession, path: str) -> DataFrame:
    """The header CSV export of events: event_id and the 101 word counts as doubles.

    Columns are read by name; the eight descriptive columns are dropped.
    """
    df = spark.read.option("header", "true").csv(path)
    keep = [c for c in df.columns if c not in EVENT_WORD_DESCRIPTIVE]
    counts = [F.col(c).try_cast("double").alias(c) for c in WORD_COUNT_FIELDS]
    missing = set(WORD_COUNT_FIELDS) - set(keep)
    if missing:
        raise ValueError(f"word-count columns missing: {sorted(missing)[:5]}")
    return df.select("event_id", *counts)


def event_words_as_array(df: DataFrame) -> DataFrame:
    """(event_id, words array<double>) from the per-column counts."""
    return df.select("event_id", F.array(*[F.col(c) for c in WORD_COUNT_FIELDS]).alias("words"))
