"""The input tables of a deployment and the views every job derives from them."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.operators import latest, summaries
from rsvpcast.operators.decode import decode_requests
from rsvpcast.operators.features import user_profile_features
from rsvpcast.sources.locale import parse_locale_lines

# The end of the recorded message span: the clock of features, ages and day counts.
DEFAULT_AS_OF = dt.datetime(2012, 12, 1, 0, 0, 0)

# Stream topic -> message-log table name.
TOPIC_TABLES = {
    "users": "topic_users",
    "user_friends": "topic_user_friends",
    "events": "topic_events",
    "event_attendees": "topic_event_attendees",
    "train": "topic_train",
    "requests": "topic_requests",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def utc(moment: dt.datetime) -> Column:
    """A UTC time without zone as a point in time, whatever the session's time zone."""
    return F.lit(f"{moment:%Y-%m-%d %H:%M:%S}Z").cast("timestamp")


class EventData:
    """Lazily built DataFrames over one folder of input tables.

    Properties are plans, not data: each is built once per object and reused by
    every consumer in the job, so Catalyst sees one shared lineage. With ``until``
    (UTC), all of them see only messages that arrived before it.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, until: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.until = until

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, name))

    def log(self, topic: str) -> DataFrame:
        messages = self.table(TOPIC_TABLES[topic])
        return messages if self.until is None else messages.filter(F.col("arrived_at") < utc(self.until))

    def state(self, *topics: str) -> str:
        """Changes whenever the logs of ``topics`` gain or lose messages."""
        messages = reduce(DataFrame.unionByName, (
            self.log(t).select(F.lit(t).alias("topic"), "topic_partition", "record_offset", "arrived_at") for t in topics))
        found = messages.agg(F.count("*"), F.sum(F.xxhash64(*messages.columns).cast("decimal(38,0)"))).first()
        return f"{found[0]}:{found[1]}"

    # decoded and de-duplicated inputs
    @cached_property
    def latest_users(self) -> DataFrame:
        return latest.latest_users(self.log("users"))

    @cached_property
    def latest_events(self) -> DataFrame:
        return latest.latest_events(self.log("events"))

    @cached_property
    def edges(self) -> DataFrame:
        return summaries.friend_edges(self.log("user_friends"))

    @cached_property
    def triples(self) -> DataFrame:
        return summaries.rsvp_triples(self.log("event_attendees"))

    @cached_property
    def train_rows(self) -> DataFrame:
        return summaries.train_rows(self.log("train"))

    @cached_property
    def event_rows(self) -> DataFrame:
        return summaries.distinct_rows(self.log("events"), "events")

    @cached_property
    def requests(self) -> DataFrame:
        return decode_requests(self.log("requests"))

    @cached_property
    def locale(self) -> DataFrame:
        return parse_locale_lines(self.table("locale_lines"))

    # summaries
    @cached_property
    def status(self) -> DataFrame:
        return summaries.user_attend_status(self.triples)

    @cached_property
    def friend_counts(self) -> DataFrame:
        return summaries.user_friend_count(self.edges)

    @cached_property
    def history(self) -> DataFrame:
        return summaries.user_attend_event_count(self.status)

    @cached_property
    def user_event_counts(self) -> DataFrame:
        return summaries.user_event_count(self.train_rows)

    @cached_property
    def event_rsvps(self) -> DataFrame:
        return summaries.event_rsvp_pivot(self.triples)

    @cached_property
    def city_levels(self) -> DataFrame:
        return summaries.popularity_levels(self.event_rows, "city", schemas.CITY_LEVELS)

    @cached_property
    def country_levels(self) -> DataFrame:
        return summaries.popularity_levels(self.event_rows, "country", schemas.COUNTRY_LEVELS)

    @cached_property
    def profiles(self) -> DataFrame:
        return user_profile_features(self.latest_users, self.locale, self.as_of)

    @contextmanager
    def persisted(self, *names: str):
        """Keeps the named views cached while the block runs (for jobs with several outputs).

        Cached blocks spill to disk under memory pressure and are recomputed from
        their lineage if an executor is lost.
        """
        frames = [getattr(self, n).persist() for n in names]
        try:
            yield self
        finally:
            for df in frames:
                df.unpersist()


SHARED_VIEWS = ("edges", "triples", "status", "train_rows", "event_rows", "latest_users", "latest_events")
