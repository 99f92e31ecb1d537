"""Reports for analysts: interest by feature, in SQL over the stored tables, and by description word."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.functions.profile import strict_int
from rsvpcast.functions.sql import register_sql
from rsvpcast.operators.words import event_word_vectors
from rsvpcast.plans.inputs import EventData
from rsvpcast.plans.store import Store
from rsvpcast.sinks.files import format_time, new_version
from rsvpcast.sources.tables import event_words_as_array, read_event_words

# SQL name -> the view of EventData it reads.
SQL_TABLES = {
    "rsvpcast_users": "latest_users",
    "rsvpcast_events": "latest_events",
    "rsvpcast_friends": "edges",
    "rsvpcast_rsvps": "triples",
    "rsvpcast_train": "train_rows",
    "rsvpcast_requests": "requests",
    "rsvpcast_locale": "locale",
}

# Training rows per value of eight features. One pass: each row is turned into eight (feature, value) rows.
INTEREST_RATE_BY_FEATURE = """
WITH pairs AS (
  SELECT t.interested, t.time_stamp, u.gender, u.birth_year, u.joined_at, u.location, e.city, e.state, e.country,
         parse_start_time(e.start_time) AS start_at
  FROM rsvpcast_train t JOIN rsvpcast_events e ON e.event_id = t.event_id JOIN rsvpcast_users u ON u.user_id = t.user_id
), features AS (
  SELECT strict_int(interested) AS label, gender_code(gender) AS user_gender, age(birth_year, :as_of) AS user_age,
         coalesce(member_years(joined_at, :as_of), 0) AS user_member_years, start_month(start_at) AS start_month,
         start_dayofweek(start_at) AS start_dayofweek, start_hour(start_at) AS start_hour,
         days_ahead(parse_invite_time(time_stamp), start_at) AS invite_ahead_days,
         location_similar(location, city, state, country) AS location_similar
  FROM pairs
), long AS (
  SELECT label, stack(8, 'user_gender', user_gender, 'user_age', user_age, 'user_member_years', user_member_years,
                      'start_month', start_month, 'start_dayofweek', start_dayofweek, 'start_hour', start_hour,
                      'invite_ahead_days', invite_ahead_days, 'location_similar', location_similar) AS (feature, value)
  FROM features
)
SELECT feature, value, count(*) AS train_rows, count_if(label = 1) AS interested_rows,
       count_if(label = 1) / count(*) AS interest_rate
FROM long GROUP BY feature, value
"""


def register_tables(spark: SparkSession, data: EventData) -> list[str]:
    """Makes the current records and the scalar functions available to ``spark.sql``; returns the table names."""
    return register_sql(spark, {name: getattr(data, view) for name, view in SQL_TABLES.items()})


def interest_rate_by_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of interested users per value of eight features of users, events and invitations."""
    data = EventData(spark, source_dir)
    register_tables(spark, data)
    as_of = f"TIMESTAMP_NTZ '{format_time(data.as_of)}'"
    return spark.sql(INTEREST_RATE_BY_FEATURE.replace(":as_of", as_of))


def export_event_words(data: EventData, path: str) -> None:
    """Writes events with their place and 101 word counts as comma-separated text with a header."""
    counts = [F.get("words", F.lit(i)).alias(name) for i, name in enumerate(schemas.WORD_COUNT_FIELDS)]
    rows = data.latest_events.join(event_word_vectors(data.log("events")), "event_id").select(
        "event_id", "user_id", "start_time", "city", "state", "zip", "country", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), *counts)
    # Ids are exact text, spaces included.
    rows.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def word_interest(words: DataFrame, train: DataFrame) -> DataFrame:
    """Per count column of ``words`` (event_id, words): events that have the word, its total, and its mean
    over interested and other rows of ``train``.

    Training rows are counted per event first, so every vector is joined and read once. All sums are
    taken in one aggregation of vectors.
    """
    interested = F.coalesce(strict_int("interested") == 1, F.lit(False))
    rows = train.groupBy("event_id").agg(F.count_if(interested).alias("yes"), F.count_if(~interested).alias("no"))
    size = len(schemas.WORD_COUNT_FIELDS)
    nothing = words.sparkSession.createDataFrame([("", [0.0] * size, 0, 0)], "event_id string, words array<double>, yes bigint, no bigint")
    rows = words.join(rows, "event_id", "left").fillna(0, ["yes", "no"]).unionByName(nothing)

    def times(weight: Column) -> Column:
        return F.transform("words", lambda count: count * weight)

    present = F.transform("words", lambda count: (count > 0).cast("double"))
    sums = rows.agg(Summarizer.sum(array_to_vector(F.concat(present, F.col("words"), times(F.col("yes")), times(F.col("no"))))).alias("sums"),
                    F.sum("yes").alias("yes"), F.sum("no").alias("no")).select(vector_to_array("sums").alias("sums"), "yes", "no")
    parts = [F.slice("sums", size * i + 1, size).alias(name) for i, name in enumerate(("events", "total", "interested", "other"))]
    named = F.array(*map(F.lit, schemas.WORD_COUNT_FIELDS)).alias("word")
    found = sums.select("yes", "no", named, *parts).select("yes", "no", F.explode(F.arrays_zip("word", "events", "total", "interested", "other")).alias("w"))
    return found.select("w.word", F.col("w.events").cast("long").alias("events"), "w.total",
                        F.try_divide("w.interested", F.col("yes")).alias("interested_mean"), F.try_divide("w.other", F.col("no")).alias("other_mean"))


def interest_by_word(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each description word occurs, and how often for interested and other users, from the exported event file."""
    data = EventData(spark, source_dir)
    path = new_version(Store.for_source(spark, source_dir).path("event-words"))
    export_event_words(data, path)
    return word_interest(event_words_as_array(read_event_words(spark, path)), data.train_rows)
