"""Feature jobs: the pieces of the model's feature table and the table itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.functions import profile as P
from rsvpcast.functions import times as T
from rsvpcast.operators import features as FT
from rsvpcast.operators import history as H
from rsvpcast.plans.inputs import EventData

FLAGS = schemas.RSVP_FLAGS


def _pairs(data: EventData) -> DataFrame:
    return data.train_rows.select("user_id", "event_id").distinct()


def _pairs_with_creator(data: EventData) -> DataFrame:
    ev = data.latest_events.select("event_id", F.col("user_id").alias("event_creator"))
    return _pairs(data).join(ev, "event_id", "inner")


def labelled_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows with their event's creator, place and day counts."""
    data = EventData(spark, source_dir)
    return FT.labelled_pairs(data.train_rows, data.latest_events, data.as_of).select(
        *schemas.TRAIN_FIELDS, "user_interested", "user_invited", "event_creator",
        "event_city", "event_state", "event_country", "invite_ahead_days", "event_start_ahead_days",
    )


def known_user_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows of users with a profile, with the user's number of training rows."""
    data = EventData(spark, source_dir)
    known = data.latest_users.select("user_id")
    rows = data.train_rows.join(known, "user_id", "left_semi")
    counts = data.user_event_counts.select("user_id", F.col("event_count").alias("user_had_event_count"))
    return rows.join(counts, "user_id", "inner").select(*schemas.TRAIN_FIELDS, "user_had_event_count")


def creator_is_friend(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training pair, whether the user follows the event's creator."""
    data = EventData(spark, source_dir)
    out = FT.creator_is_friend(_pairs_with_creator(data), data.edges)
    return out.select("user_id", "event_id", "event_creator",
                      F.col("event_creator_is_friend").cast("int").alias("event_creator_is_friend"))


def pair_friend_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training pair, the user's number of friends."""
    data = EventData(spark, source_dir)
    out = FT.pair_friend_counts(_pairs(data), data.friend_counts)
    return out.select("user_id", "event_id", F.col("user_friend_count").cast("long"))


def pair_friend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training pair, friends per RSVP kind for the event and their shares."""
    data = EventData(spark, source_dir)
    out = FT.with_friend_summary(_pairs(data), data.edges, data.status, data.friend_counts)
    counts = [f"user_{flag}_friends_count" for flag in FLAGS]
    shares = [f"user_{flag}_friends_percentage" for flag in FLAGS]
    return out.select("user_id", "event_id", *[F.col(c).cast("long") for c in counts], *shares)


def pair_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training pair, the user's own RSVP totals per kind."""
    data = EventData(spark, source_dir)
    out = FT.with_user_history(_pairs(data), data.history)
    cols = [f"user_{flag}_event_count" for flag in FLAGS]
    return out.select("user_id", "event_id", *[F.col(c).cast("long") for c in cols])


def location_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training pair, whether the user's location mentions the event's place."""
    data = EventData(spark, source_dir)
    users = data.latest_users.select("user_id", "location")
    events = data.latest_events.select("event_id", "city", "state", "country")
    p = _pairs(data).join(users, "user_id", "inner").join(events, "event_id", "inner")
    return p.select(
        "user_id", "event_id",
        P.location_similar("location", "city", "state", "country").alias("location_similar"),
        P.location_similar("location", "city", "state", "country", blank_matches=False)
        .alias("location_similar_strict"),
    )


def user_profile_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locale id, gender code, age, time zone and membership years of each user."""
    data = EventData(spark, source_dir)
    return data.profiles.select(
        "user_id", "user_locale", "user_gender", "user_age", "user_time_zone",
        F.col("user_member_years").cast("int"),
    )


def event_start_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed start time of each event with month, weekday, hour and days ahead."""
    data = EventData(spark, source_dir)
    return FT.event_start_facts(data.latest_events, data.as_of)


def event_place_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and country popularity level of each event."""
    data = EventData(spark, source_dir)
    return FT.event_place_levels(data.latest_events, data.city_levels, data.country_levels)


def invite_ahead_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training row, calendar days from the invitation to the event's start."""
    data = EventData(spark, source_dir)
    ev = data.latest_events.select("event_id", "start_time")
    rows = data.train_rows.join(ev, "event_id", "inner")
    invite_at = T.parse_invite_time("time_stamp")
    start_at = T.parse_start_time("start_time")
    return rows.select(
        *schemas.TRAIN_FIELDS, invite_at.alias("invite_at"), start_at.alias("start_at"),
        T.invite_ahead_days(invite_at, start_at).alias("invite_ahead_days"),
    )


def elapsed_days_since_invite(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training row, whole days from the invitation to the as-of time, plus 1."""
    data = EventData(spark, source_dir)
    return data.train_rows.select(
        *schemas.TRAIN_FIELDS,
        T.elapsed_days(T.parse_invite_time("time_stamp"), data.as_of).alias("invite_elapsed_days"),
    )


def event_profile_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten event-side features of each event with all four RSVP kinds."""
    data = EventData(spark, source_dir)
    facts = FT.event_start_facts(data.latest_events, data.as_of)
    levels = FT.event_place_levels(data.latest_events, data.city_levels, data.country_levels)
    df = facts.join(data.event_rsvps, "event_id", "inner").join(levels, "event_id", "left")
    zero = F.lit(0)
    return df.select(
        "event_id",
        F.coalesce("start_ahead_days", zero).alias("event_start_ahead_days"),
        F.coalesce("start_month", zero).alias("event_start_month"),
        F.coalesce("start_dayofweek", zero).alias("event_start_dayofweek"),
        F.coalesce("start_hour", zero).alias("event_start_hour"),
        "event_invited_user_count", "event_attended_user_count",
        "event_not_attended_user_count", "event_maybe_attended_user_count",
        F.coalesce("event_city_level", zero).alias("event_city_level"),
        F.coalesce("event_country_level", zero).alias("event_country_level"),
    )


def rsvp_counts_at_invite(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each training row, the event's, user's and friends' RSVPs known when the invitation was sent."""
    data = EventData(spark, source_dir)
    rows = data.train_rows.withColumn("at", H.seconds(T.parse_invite_time("time_stamp")))
    rsvps, edges = (H.first_seen(data.log(topic), topic) for topic in ("event_attendees", "user_friends"))
    found = H.rsvp_counts_at(rows, rsvps, edges)
    names = [name.format(flag) for name in ("event_{}_user_count", "user_{}_event_count", "user_{}_friends_count") for flag in FLAGS]
    return found.select(*schemas.TRAIN_FIELDS, *names)


def training_feature_rows(data: EventData, train: DataFrame | None = None) -> DataFrame:
    """Feature rows of ``train``, by default every distinct training row, ages not yet imputed."""
    pairs = FT.labelled_pairs(data.train_rows if train is None else train, data.latest_events, data.as_of).select(
        "user_id", "event_id", "invited", "time_stamp", "interested", "user_interested",
        *FT.PAIR_EVENT_COLUMNS,
    )
    return FT.feature_rows(
        pairs, data.profiles, data.event_rsvps, data.edges, data.status, data.friend_counts,
        data.history, data.user_event_counts, data.city_levels, data.country_levels,
        data.as_of, keep=["invited", "time_stamp", "interested"],
    )


def training_mean_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean user age over the training feature rows, with the row counts."""
    return FT.mean_age(training_feature_rows(EventData(spark, source_dir)))


def build_training_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model's training table: label, the training row and the 33 features.

    Missing ages are filled with the mean age of the same rows, computed as a
    scalar subquery of the same plan.
    """
    rows = training_feature_rows(EventData(spark, source_dir))
    return FT.impute_age_from(rows, FT.mean_age(rows))
