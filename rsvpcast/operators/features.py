"""The 33 model features of a (user, event) pair, shared by training and scoring.

Pairs carry their own event fields (creator, start time, place): training takes
them from the event's latest record, scoring from the request. Everything else
is looked up from per-user and per-event summaries:

- the user's latest profile: locale id, gender code, age, time zone, years of
  membership, location;
- the user's friend count, own RSVP totals and number of training rows;
- the event's RSVP counts per kind (pairs of events lacking a kind drop out);
- per pair: whether the creator is a friend, and how many friends gave each
  RSVP kind to the event, with their share of all friends;
- city and country popularity levels and a location match.

Missing values fall back to 0 except age, which is filled with the mean age of
the training rows (``impute_age``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.functions import profile as P
from rsvpcast.functions import times as T
from rsvpcast.operators.lookup import bounded_broadcast
from rsvpcast.operators.skew import skew_safe_join

FLAGS = schemas.RSVP_FLAGS

PAIR_EVENT_COLUMNS = [
    "event_creator", "start_time", "event_city", "event_state", "event_country",
]


def locale_ids(locale: DataFrame) -> DataFrame:
    """Locale name -> smallest id listed for it (names compare exactly)."""
    return locale.groupBy("locale").agg(F.min("locale_id").alias("locale_id"))


def with_locale_id(users: DataFrame, locale: DataFrame) -> DataFrame:
    """Adds ``user_locale``: the id of the user's locale name (smallest if several), 0 if unknown."""
    ids = locale_ids(locale)
    joined = users.join(ids, "locale", "left")
    return joined.withColumn("user_locale", F.coalesce(F.col("locale_id"), F.lit(0))).drop("locale_id")


def user_profile_features(users: DataFrame, locale: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Five profile features per user from the latest profiles, plus the location text."""
    joined = with_locale_id(users, locale)
    return joined.select(
        "user_id",
        "location",
        "user_locale",
        P.gender_code("gender").alias("user_gender"),
        T.age("birth_year", as_of).alias("user_age"),
        F.coalesce(P.truncated_number("time_zone"), F.lit(0)).alias("user_time_zone"),
        F.coalesce(T.member_years("joined_at", as_of), F.lit(0)).alias("user_member_years"),
    )


def event_start_facts(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parsed start time of each event with month, weekday, hour and days from ``as_of``."""
    start_at = T.parse_start_time("start_time")
    df = events.select("event_id", start_at.alias("start_at"))
    facts = T.start_facts(F.col("start_at"))
    return df.select(
        "event_id",
        "start_at",
        facts["month"].alias("start_month"),
        facts["dayofweek"].alias("start_dayofweek"),
        facts["hour"].alias("start_hour"),
        T.start_ahead_days(F.col("start_at"), as_of).alias("start_ahead_days"),
    )


def with_place_levels(
    df: DataFrame, city_levels: DataFrame, country_levels: DataFrame,
    city_col: str = "city", country_col: str = "country",
) -> DataFrame:
    """Adds ``event_city_level`` and ``event_country_level`` (0 when not in the top lists)."""
    cities = bounded_broadcast(city_levels.select(
        F.col("city").alias("_level_city"), F.col("level").alias("event_city_level")))
    countries = bounded_broadcast(country_levels.select(
        F.col("country").alias("_level_country"), F.col("level").alias("event_country_level")))
    out = df.join(cities, F.col(city_col) == F.col("_level_city"), "left")
    out = out.join(countries, F.col(country_col) == F.col("_level_country"), "left")
    return out.drop("_level_city", "_level_country").fillna(
        0, subset=["event_city_level", "event_country_level"]
    )


def event_place_levels(events: DataFrame, city_levels: DataFrame, country_levels: DataFrame) -> DataFrame:
    """City and country popularity level of each event."""
    df = with_place_levels(events.select("event_id", "city", "country"), city_levels, country_levels)
    return df.select("event_id", "event_city_level", "event_country_level")


def labelled_pairs(train: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Training rows joined to their event's latest record, with label and day counts."""
    ev = events.select(
        "event_id",
        F.col("user_id").alias("event_creator"),
        "start_time",
        F.col("city").alias("event_city"),
        F.col("state").alias("event_state"),
        F.col("country").alias("event_country"),
    )
    joined = train.join(ev, "event_id", "inner")
    invite_at = T.parse_invite_time("time_stamp")
    start_at = T.parse_start_time("start_time")
    return joined.select(
        *schemas.TRAIN_FIELDS,
        F.coalesce(P.strict_int("interested"), F.lit(0)).alias("user_interested"),
        F.coalesce(P.strict_int("invited"), F.lit(0)).alias("user_invited"),
        *PAIR_EVENT_COLUMNS,
        T.invite_ahead_days(invite_at, start_at).alias("invite_ahead_days"),
        T.start_ahead_days(start_at, as_of).alias("event_start_ahead_days"),
    )


def request_pairs(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Scoring requests shaped like labelled pairs, with the event fields they carry."""
    invite_at = T.parse_invite_time("time_stamp")
    start_at = T.parse_start_time("start_time")
    facts = T.start_facts(start_at)
    return requests.select(
        "topic_partition",
        "record_offset",
        "user_id",
        "event_id",
        F.lit(0).alias("user_interested"),
        F.coalesce(P.strict_int("invited"), F.lit(0)).alias("user_invited"),
        "time_stamp",
        "event_creator",
        "start_time",
        F.col("city").alias("event_city"),
        F.col("state").alias("event_state"),
        F.col("country").alias("event_country"),
        T.invite_ahead_days(invite_at, start_at).alias("invite_ahead_days"),
        T.start_ahead_days(start_at, as_of).alias("event_start_ahead_days"),
        facts["month"].alias("event_start_month"),
        facts["dayofweek"].alias("event_start_dayofweek"),
        facts["hour"].alias("event_start_hour"),
    )


def creator_is_friend(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Adds ``event_creator_is_friend``: 1 when an edge user -> creator exists."""
    e = edges.select(
        F.col("user_id").alias("_edge_user"),
        F.col("friend_id").alias("_edge_friend"),
        F.lit(1).alias("event_creator_is_friend"),
    )
    cond = (F.col("user_id") == F.col("_edge_user")) & (F.col("event_creator") == F.col("_edge_friend"))
    return (
        pairs.join(e, cond, "left")
        .drop("_edge_user", "_edge_friend")
        .fillna(0, subset=["event_creator_is_friend"])
    )


def pair_friend_counts(pairs: DataFrame, friend_counts: DataFrame) -> DataFrame:
    """Adds ``user_friend_count`` (0 when the user has no friends)."""
    fc = friend_counts.select("user_id", F.col("friend_count").alias("user_friend_count"))
    return pairs.join(fc, "user_id", "left").fillna(0, subset=["user_friend_count"])


def friends_at_events(pairs: DataFrame, edges: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Each distinct (user_id, event_id) of ``pairs`` with the user's friends that have ``rsvps`` to the event.

    The result has the other columns of ``edges`` (user_id, friend_id) and ``rsvps`` (friend_id, event_id).
    An edge is expanded to the user's pairs or to the friend's RSVPs, whichever are fewer, so neither a
    friend with many RSVPs nor a user with many pairs multiplies the work.
    """
    keys = pairs.select("user_id", "event_id").distinct()
    asked = keys.groupBy("user_id").agg(F.count(F.lit(1)).alias("_asked"))
    given = rsvps.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_given"))
    weighed = edges.join(asked, "user_id").join(given, "friend_id")
    few_given = F.col("_given") <= F.col("_asked")
    by_friend = weighed.filter(few_given).select(*edges.columns).join(rsvps, "friend_id").join(keys, ["user_id", "event_id"])
    by_user = skew_safe_join(keys, weighed.filter(~few_given).select(*edges.columns), "user_id", "user_id", "inner")
    return by_friend.unionByName(by_user.join(rsvps, ["friend_id", "event_id"]))


def pair_friend_rsvp_counts(pairs: DataFrame, edges: DataFrame, status: DataFrame) -> DataFrame:
    """Per distinct (user_id, event_id) of ``pairs``, friends giving each RSVP kind to the event.

    The work grows with the candidate pairs rather than with the whole friend
    graph. Pairs with no responding friend get no row.
    """
    matched = friends_at_events(pairs, edges, status.withColumnRenamed("attend_user_id", "friend_id"))
    return matched.groupBy("user_id", "event_id").agg(
        *[F.sum(flag).cast("long").alias(f"user_{flag}_friends_count") for flag in FLAGS]
    )


def with_friend_summary(
    pairs: DataFrame, edges: DataFrame, status: DataFrame, friend_counts: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Adds the four friend RSVP counts and their percentages of the friend count.

    ``counts`` may be precomputed by ``pair_friend_rsvp_counts`` over a superset
    of the pairs.
    """
    if counts is None:
        counts = pair_friend_rsvp_counts(pairs, edges, status)
    count_cols = [f"user_{flag}_friends_count" for flag in FLAGS]
    out = pairs.join(counts, ["user_id", "event_id"], "left").fillna(0, subset=count_cols)
    if "user_friend_count" not in out.columns:
        out = pair_friend_counts(out, friend_counts)
    return friend_percentages(out)


def friend_percentages(df: DataFrame) -> DataFrame:
    """Adds each friend RSVP count times 100 over ``user_friend_count``, as doubles; 0 without friends."""
    count_cols = [f"user_{flag}_friends_count" for flag in FLAGS]
    shares = [
        F.coalesce(
            F.try_divide(F.col(c).cast("double") * 100, F.col("user_friend_count").cast("double")),
            F.lit(0.0),
        ).alias(c.replace("_count", "_percentage"))
        for c in count_cols
    ]
    return df.select("*", *shares)


def with_user_history(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Adds the user's own RSVP totals per kind (0 when none)."""
    h = history.select(
        "user_id",
        *[F.col(f"{flag}_count").alias(f"user_{flag}_event_count") for flag in FLAGS],
    )
    cols = [f"user_{flag}_event_count" for flag in FLAGS]
    return pairs.join(h, "user_id", "left").fillna(0, subset=cols)


def with_event_counts(pairs: DataFrame, user_event_counts: DataFrame) -> DataFrame:
    """Adds ``user_had_event_count`` (0 when absent)."""
    c = user_event_counts.select("user_id", F.col("event_count").alias("user_had_event_count"))
    return pairs.join(c, "user_id", "left").fillna(0, subset=["user_had_event_count"])


def with_user_profile(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds the user's profile features; pairs of users without a profile are dropped."""
    return pairs.join(profiles, "user_id", "inner")


def with_event_rsvp_counts(pairs: DataFrame, event_rsvps: DataFrame, require_all_types: bool = True) -> DataFrame:
    """Adds the event's user count per RSVP kind.

    By default pairs of events missing from ``event_rsvps`` are dropped (with
    the default pivot, events lacking any of the four kinds).
    ``require_all_types=False`` keeps every pair and fills missing counts
    with 0; pass ``event_rsvp_pivot(triples, require_all_types=False)`` to keep
    the kinds an incomplete event does have.
    """
    if require_all_types:
        return pairs.join(event_rsvps, "event_id", "inner")
    cols = [c for c in event_rsvps.columns if c != "event_id"]
    return pairs.join(event_rsvps, "event_id", "left").fillna(0, subset=cols)


def feature_rows(
    pairs: DataFrame,
    profiles: DataFrame,
    event_rsvps: DataFrame,
    edges: DataFrame,
    status: DataFrame,
    friend_counts: DataFrame,
    history: DataFrame,
    user_event_counts: DataFrame,
    city_levels: DataFrame,
    country_levels: DataFrame,
    as_of: dt.datetime,
    keep: list[str] | None = None,
    friend_rsvp_counts: DataFrame | None = None,
) -> DataFrame:
    """Feature rows of ``pairs``: label, ids, ``keep`` columns and the 33 features as doubles.

    ``pairs`` needs user_id, event_id, invited, time_stamp, user_interested and
    the event columns creator, start_time, event_city, event_state,
    event_country. Pairs of users without a profile, or of events without all
    four RSVP kinds, are dropped. ``user_age`` stays NULL where unknown; see
    ``impute_age``. ``friend_rsvp_counts`` may be given if it is known for all pairs.
    """
    keep = keep or []
    # Friend RSVPs are counted for the distinct input pairs before any lookup,
    # so the expansion runs once on the smallest key set.
    if friend_rsvp_counts is None:
        friend_rsvp_counts = pair_friend_rsvp_counts(pairs, edges, status)
    # Lookups hold one row per key; a hot user or event on the pair side is
    # split by adaptive execution's skew-join handling.
    # Joins are grouped by key (event, then user) so consecutive joins reuse
    # the pair side's partitioning instead of shuffling it again.
    p = with_event_rsvp_counts(pairs, event_rsvps)
    p = with_user_profile(p, profiles)
    p = pair_friend_counts(p, friend_counts)
    p = with_user_history(p, history)
    p = with_event_counts(p, user_event_counts)
    p = creator_is_friend(p, edges)
    p = with_friend_summary(p, edges, status, friend_counts, friend_rsvp_counts)
    p = with_place_levels(p, city_levels, country_levels, "event_city", "event_country")
    invite_at = T.parse_invite_time("time_stamp")
    start_at = T.parse_start_time("start_time")
    facts = T.start_facts(start_at)
    p = p.select(
        "*",
        F.coalesce(P.strict_int("invited"), F.lit(0)).alias("user_invited"),
        F.coalesce(T.invite_ahead_days(invite_at, start_at), F.lit(0)).alias("user_invite_ahead_days"),
        F.coalesce(T.start_ahead_days(start_at, as_of), F.lit(0)).alias("event_start_ahead_days"),
        F.coalesce(facts["month"], F.lit(0)).alias("event_start_month"),
        F.coalesce(facts["dayofweek"], F.lit(0)).alias("event_start_dayofweek"),
        F.coalesce(facts["hour"], F.lit(0)).alias("event_start_hour"),
        P.location_similar("location", "event_city", "event_state", "event_country").alias("location_similar"),
    )
    return p.select(
        F.col(schemas.LABEL_COLUMN).cast("int").alias(schemas.LABEL_COLUMN),
        "user_id",
        "event_id",
        *keep,
        *[F.col(c).cast("double").alias(c) for c in schemas.FEATURE_COLUMNS],
    )


def mean_age(features: DataFrame) -> DataFrame:
    """One row: mean of ``user_age`` over the rows (each row weighted once) and the counts."""
    return features.agg(
        F.avg("user_age").cast("double").alias("mean_age"),
        F.count(F.lit(1)).alias("feature_rows"),
        F.count("user_age").alias("aged_rows"),
    )


def impute_age(features: DataFrame, mean: float | None) -> DataFrame:
    """Fills NULL ages with ``mean`` (0 when there is no mean)."""
    fill = 0.0 if mean is None else float(mean)
    return features.withColumn("user_age", F.coalesce(F.col("user_age"), F.lit(fill)))


def impute_age_from(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Fills NULL ages with the ``mean_age`` of a one-row ``stats`` frame (0 when NULL)."""
    mean = stats.select(F.coalesce(F.col("mean_age"), F.lit(0.0))).scalar()
    return features.withColumn("user_age", F.coalesce(F.col("user_age"), mean))
