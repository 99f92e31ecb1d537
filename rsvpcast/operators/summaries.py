"""Summaries of the friend graph, RSVPs and training rows.

Every summary starts from de-duplicated inputs: distinct friend edges, distinct
RSVP triples and distinct training rows, so a re-sent line counts once. All
aggregations are partial + final hash aggregations.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.operators.decode import decode_topic
from rsvpcast.operators.lookup import bounded_broadcast
from rsvpcast.operators.skew import skew_safe_join
from rsvpcast.session import dropped_shuffles

FLAGS = schemas.RSVP_FLAGS
# Events of the most followed friends that every executor keeps in memory, and how many friends these are at most.
SHARED_EVENTS = 500_000
LISTED_FRIENDS = 10_000
# Pairs of a friend edge and an event that are worth a partition, and that one should hold at most.
LEAST_PAIRS = 50_000
MOST_PAIRS = 1_000_000
# Events of a friend that are worth making pairs for groups of followers, and how many such groups a partition should hold.
LONG_LIST = 1_000
GROUPS = 8
# Followers of a crowded friend that come one after another for each event. Multiples of eight suit Parquet, whose
# pages of 20,000 rows should hold many repeats. A group has at least four such runs, unless there are too few followers.
RUN = 256


def distinct_rows(log: DataFrame, topic: str) -> DataFrame:
    """Distinct decoded tuples of a topic (the rows of its counted table)."""
    names, _ = schemas.TOPICS[topic]
    decoded = decode_topic(log, topic, keep=[])
    if topic == "events":
        return decoded.select(*schemas.EVENT_STORED_FIELDS).distinct()
    return decoded.select(*names).distinct()


def friend_edges(friends_log: DataFrame) -> DataFrame:
    """Distinct directed edges (user_id, friend_id); blank friends kept."""
    return distinct_rows(friends_log, "user_friends")


def rsvp_triples(attendees_log: DataFrame) -> DataFrame:
    """Distinct RSVP triples (event_id, user_id, attend_type)."""
    return distinct_rows(attendees_log, "event_attendees")


def train_rows(train_log: DataFrame) -> DataFrame:
    """Distinct training tuples (user_id, event_id, invited, time_stamp, interested)."""
    return distinct_rows(train_log, "train")


def rsvp_flags(triples: DataFrame) -> DataFrame:
    """Adds one 0/1 flag per RSVP kind; case-sensitive, untrimmed; unknown kinds give zeros."""
    return triples.select(
        "*",
        *[F.when(F.col("attend_type") == kind, 1).otherwise(0).alias(flag)
          for kind, flag in schemas.RSVP_KINDS],
    )


def user_attend_status(triples: DataFrame) -> DataFrame:
    """Per (event_id, attend_user_id), which RSVP kinds were given; several can be 1."""
    flagged = rsvp_flags(triples)
    return flagged.groupBy("event_id", F.col("user_id").alias("attend_user_id")).agg(
        *[F.max(flag).alias(flag) for flag in FLAGS]
    )


def user_attend_event_count(status: DataFrame) -> DataFrame:
    """Per user (not the empty string), the number of events of each RSVP kind."""
    return (
        status.filter(F.col("attend_user_id") != "")
        .groupBy(F.col("attend_user_id").alias("user_id"))
        .agg(*[F.sum(flag).cast("long").alias(f"{flag}_count") for flag in FLAGS])
    )


def event_attendee_count(triples: DataFrame) -> DataFrame:
    """Distinct users per (event_id, attend_type), the type grouped exactly as sent."""
    return triples.groupBy("event_id", "attend_type").agg(
        F.count(F.lit(1)).alias("attend_count")
    )


def event_rsvp_pivot(triples: DataFrame, require_all_types: bool = True) -> DataFrame:
    """Per event, the distinct users of each RSVP kind.

    By default only events with all four kinds are kept; with
    ``require_all_types=False`` every event with any of the kinds is kept and a
    missing kind counts 0.
    """
    names = {
        "invited": "event_invited_user_count",
        "attended": "event_attended_user_count",
        "not_attended": "event_not_attended_user_count",
        "maybe_attended": "event_maybe_attended_user_count",
    }
    kinds = [kind for kind, _ in schemas.RSVP_KINDS]
    counts = triples.filter(F.col("attend_type").isin(kinds)).groupBy("event_id").agg(
        *[F.count_if(F.col("attend_type") == kind).alias(names[flag])
          for kind, flag in schemas.RSVP_KINDS]
    )
    if not require_all_types:
        return counts
    cond = None
    for col in names.values():
        cond = (F.col(col) > 0) if cond is None else cond & (F.col(col) > 0)
    return counts.filter(cond)


def user_friend_count(edges: DataFrame) -> DataFrame:
    """Out-degree per user, ignoring friends that are blank after trimming."""
    return (
        edges.filter(F.trim("friend_id") != "")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("friend_count"))
    )


class PairPlan(NamedTuple):
    """How the pairs of a friend edge and an event of the friend are made.

    ``popular`` (friend_id) are the friends whose events every executor keeps. ``crowded`` (friend_id, events,
    groups, slices) are those of them who answered so many events, and have so many followers, that their pairs are
    made for groups of followers and slices of events; None if there are none. The other pairs fit into ``partitions``.
    """

    popular: DataFrame
    crowded: DataFrame | None
    partitions: int
    crowded_partitions: int


def plan_friend_pairs(edges: DataFrame, status: DataFrame, most: int, long_list: int = LONG_LIST, group: int = MOST_PAIRS) -> PairPlan:
    """Takes the friends with the most followers whose events together are at most ``most`` as popular ones.

    At most ``LISTED_FRIENDS`` friends are listed. Those with ``long_list`` events and more than ``group`` pairs are crowded.
    """
    spark = edges.sparkSession
    followers = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("followers"))
    events = status.groupBy(F.col("attend_user_id").alias("friend_id")).agg(F.count(F.lit(1)).alias("events"))
    friends = followers.join(events, "friend_id").persist()
    try:
        with dropped_shuffles(spark):
            pairs = int(friends.agg(F.sum(F.col("followers").cast("decimal(38,0)") * F.col("events"))).first()[0] or 0)
            first = friends.filter(F.col("events") <= most).orderBy(F.desc("followers"), "friend_id").limit(LISTED_FRIENDS).collect()
    finally:
        friends.unpersist()
    totals = accumulate(row["events"] for row in first)
    first = [row for row, total in zip(first, totals) if total <= most]
    popular = spark.createDataFrame([(row["friend_id"],) for row in first], "friend_id string")
    long = [row for row in first if row["events"] >= long_list and row["followers"] * row["events"] > group]
    made = sum(row["followers"] * row["events"] for row in long)
    widths = [min(row["followers"], max(4 * RUN, group // row["events"])) for row in long]
    groups = [(row["friend_id"], row["events"], -(-row["followers"] // width), -(-width * row["events"] // group)) for row, width in zip(long, widths)]
    crowded = spark.createDataFrame(groups, "friend_id string, events long, groups long, slices long") if long else None
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = pairs - made
    return PairPlan(popular, crowded, max(1, min(usual, rest // LEAST_PAIRS), -(-rest // MOST_PAIRS)),
                    max(1, min(usual, made // LEAST_PAIRS), -(-made // (GROUPS * group))))


def every_slice(followers: DataFrame, plan: PairPlan) -> DataFrame:
    """``followers`` of crowded friends (friend_id) once for each ``_slice`` of the friend's events."""
    sizes = plan.crowded.select("friend_id", "slices")
    sliced = followers.join(bounded_broadcast(sizes), "friend_id").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    return sliced.drop("slices")


def crowded_pairs(followers: DataFrame, status: DataFrame, plan: PairPlan) -> DataFrame:
    """(friend_id, follower, event_id, flags) for each of ``followers`` and each event of its slice.

    ``followers`` (friend_id, _slice, struct follower with user_id) are those of :func:`every_slice`. They come in
    runs, one after another for every event, so that written columns repeat and take little space. Runs do not get
    shorter when the friend has more events.
    """
    sizes = plan.crowded.select("friend_id", "groups")
    dealt = followers.join(bounded_broadcast(sizes), "friend_id").withColumn("_group", F.pmod(F.xxhash64("follower.user_id"), F.col("groups")))
    keys = ["friend_id", "_group", "_slice"]
    grouped = dealt.repartition(plan.crowded_partitions, *keys).groupBy(*keys).agg(F.collect_list("follower").alias("_followers"))
    starts = F.explode(F.sequence(F.lit(1), F.size("_followers"), F.lit(RUN))).alias("_start")
    runs = grouped.select("friend_id", "_slice", "_followers", starts).withColumn("_followers", F.slice("_followers", F.col("_start"), RUN))
    events = bounded_broadcast(with_slice(crowded_events(status, plan), plan))
    return runs.join(events, ["friend_id", "_slice"]).select("friend_id", "event_id", *FLAGS, F.explode("_followers").alias("follower"))


def crowded_events(status: DataFrame, plan: PairPlan) -> DataFrame:
    """Status rows of crowded friends, as (friend_id, event_id, flags)."""
    theirs = status.withColumnRenamed("attend_user_id", "friend_id").join(bounded_broadcast(plan.crowded), "friend_id", "left_semi")
    return theirs.select("friend_id", "event_id", *FLAGS)


def with_slice(events: DataFrame, plan: PairPlan) -> DataFrame:
    """Adds ``_slice``, the part of the crowded friend's events that an event (friend_id, event_id) belongs to."""
    sizes = bounded_broadcast(plan.crowded.select("friend_id", "slices"))
    return events.join(sizes, "friend_id").withColumn("_slice", F.pmod(F.xxhash64("event_id"), F.col("slices"))).drop("slices")


def split_by_followers(edges: DataFrame, status: DataFrame, popular: DataFrame, **skew) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Edges to ``popular`` friends, these friends' status rows, and all other edges expanded to events.

    The status rows are few enough for every executor, so the pairs that popular friends make,
    by far the most, need not be moved between executors.
    """
    popular = bounded_broadcast(popular)
    shared = status.withColumnRenamed("attend_user_id", "friend_id").join(popular, "friend_id", "left_semi")
    others = skew_safe_join(edges.join(popular, "friend_id", "left_anti"), status, "friend_id", "attend_user_id", "inner", **skew)
    return edges.join(popular, "friend_id", "left_semi"), bounded_broadcast(shared), others


def friend_rsvps(edges: DataFrame, status: DataFrame, most: int = SHARED_EVENTS, long_list: int = LONG_LIST,
                 group: int = MOST_PAIRS, **skew) -> DataFrame:
    """Each edge expanded to every event its friend responded to, with the friend's flags.

    The size is the sum over edges of the friend's events. Events of the most
    followed friends, ``most`` in all, are looked up in memory; other popular
    friends are spread over salted buckets.
    """
    plan = plan_friend_pairs(edges, status, most, long_list, group)
    near, shared, others = split_by_followers(edges, status, plan.popular, **skew)
    columns = ["user_id", "friend_id", "event_id", *FLAGS]
    found = others.select(*columns)
    if plan.crowded is not None:
        crowded = near.join(bounded_broadcast(plan.crowded), "friend_id", "left_semi")
        pairs = crowded_pairs(every_slice(crowded.select("friend_id", F.struct("user_id").alias("follower")), plan), status, plan)
        found = found.unionByName(pairs.select("follower.user_id", "friend_id", "event_id", *FLAGS))
        near = near.join(bounded_broadcast(plan.crowded), "friend_id", "left_anti")
    near = near.repartition(plan.partitions, "user_id")
    return near.join(shared, "friend_id").select(*columns).unionByName(found)


def friend_attend_summary(edges: DataFrame, status: DataFrame, keep: tuple[str, ...] = (), most: int = SHARED_EVENTS,
                          long_list: int = LONG_LIST, group: int = MOST_PAIRS, **skew) -> DataFrame:
    """Per (user_id, event_id), how many friends gave each RSVP kind; all-zero rows occur.

    Edges are dealt by user before those to popular friends are expanded, so a
    user's pairs are made and added up in one place. ``keep`` names columns of
    ``edges`` that depend on the user only; they come back with each row.

    Events that a user has from a crowded friend alone need no adding up. They are most of
    the result and are made apart from the others.
    """
    plan = plan_friend_pairs(edges, status, most, long_list, group)
    near, shared, others = split_by_followers(edges, status, plan.popular, **skew)
    rows = others.select("user_id", *keep, F.lit(None).cast("string").alias("friend_id"), "event_id", *FLAGS).unionByName(
        near.select("user_id", *keep, "friend_id"), allowMissingColumns=True)
    theirs = shared.select(F.col("friend_id").alias("_friend"), F.col("event_id").alias("_event"), *[F.col(f).alias(f"_{f}") for f in FLAGS])
    dealt = rows.repartition(plan.partitions, "user_id").withColumn("_lead", F.lit(None).cast("string"))
    if plan.crowded is not None:
        # Each user's crowded friend with the most events; any others are added up like usual friends.
        longest = F.max_by("friend_id", F.struct("events", "friend_id")).alias("_lead")
        leads = dealt.filter("user_id is not null").join(bounded_broadcast(plan.crowded), "friend_id").groupBy("user_id", *keep).agg(longest)
        named = leads.select(F.col("user_id").alias("_follower"), "_lead")
        dealt = dealt.drop("_lead").join(named, F.col("user_id") == F.col("_follower"), "left").drop("_follower")
        dealt = dealt.filter(~F.coalesce(F.col("friend_id") == F.col("_lead"), F.lit(False)))
    found = dealt.join(bounded_broadcast(theirs), F.col("friend_id") == F.col("_friend"), "left")
    made = F.col("_friend").isNotNull()
    event = F.when(made, F.col("_event")).otherwise(F.col("event_id")).alias("event_id")
    flags = [F.when(made, F.col(f"_{flag}")).otherwise(F.col(flag)).alias(flag) for flag in FLAGS]
    pairs = found.select("user_id", *keep, "_lead", event, *flags)
    names = {flag: f"{flag}_friends_count" for flag in FLAGS}
    counts = pairs.groupBy("user_id", "event_id", "_lead", *keep).agg(*[F.sum(flag).cast("long").alias(name) for flag, name in names.items()])
    columns = ["user_id", "event_id", *keep, *names.values()]
    if plan.crowded is None:
        return counts.select(*columns)
    led = crowded_events(status, plan).select(
        F.col("friend_id").alias("_friend"), F.col("event_id").alias("_event"), *[F.col(f).alias(f"_{f}") for f in FLAGS])
    both = (F.col("_lead") == F.col("_friend")) & (F.col("event_id") == F.col("_event"))
    counts = counts.join(bounded_broadcast(led), both, "left").select(
        "user_id", "event_id", *keep, *[(F.col(name) + F.coalesce(f"_{flag}", F.lit(0))).alias(name) for flag, name in names.items()])
    shared_events = pairs.join(bounded_broadcast(led.select("_friend", "_event")), both, "left_semi")
    shared_events = with_slice(shared_events.select("user_id", F.col("_lead").alias("friend_id"), "event_id"), plan).groupBy(
        F.col("user_id").alias("_follower"), F.col("_slice").alias("_part")).agg(F.collect_set("event_id").alias("counted"))
    same = (F.col("user_id") == F.col("_follower")) & (F.col("_slice") == F.col("_part"))
    followers = every_slice(leads.withColumnRenamed("_lead", "friend_id"), plan).join(shared_events, same, "left").select(
        "friend_id", "_slice", F.struct("user_id", *keep, "counted").alias("follower"))
    alone = crowded_pairs(followers, status, plan).filter(~F.coalesce(F.array_contains("follower.counted", F.col("event_id")), F.lit(False)))
    return counts.unionByName(alone.select(
        "follower.user_id", "event_id", *[f"follower.{k}" for k in keep], *[F.col(f).cast("long").alias(name) for f, name in names.items()]))


def user_event_count(train: DataFrame) -> DataFrame:
    """Training rows per user (not distinct events)."""
    return train.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` most frequent values of ``col`` with ``row_count`` and ``rank`` (1 = most).

    Ties break by value ascending in binary order. The ordering runs as a
    per-partition top-n and a merge; the rank window sees at most n rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.desc("row_count"), F.asc_nulls_last(col)).limit(n)
    order = Window.orderBy(F.desc("row_count"), F.asc_nulls_last(col))
    return top.withColumn("rank", F.row_number().over(order))


def popularity_levels(df: DataFrame, col: str, n: int, drop_blank: bool = True) -> DataFrame:
    """Level ``n + 1 - rank`` of the ``n`` most frequent values; blanks dropped after ranking."""
    levels = top_values(df, col, n).select(col, (F.lit(n + 1) - F.col("rank")).alias("level"))
    if drop_blank:
        levels = levels.filter(F.col(col) != "")
    return levels


def union_event_counts(batch_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Distinct union of two per-user count tables; differing counts give two rows."""
    cols = ["user_id", "event_count"]
    return batch_counts.select(*cols).unionByName(stored_counts.select(*cols)).distinct()


def merge_event_counts(batch_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """One row per user: batch count plus stored count, a missing count being 0."""
    cols = ["user_id", "event_count"]
    both = batch_counts.select(*cols).unionByName(stored_counts.select(*cols))
    return both.groupBy("user_id").agg(F.sum("event_count").cast("long").alias("event_count"))


def request_event_counts(requests: DataFrame) -> DataFrame:
    """Per user_id of a request batch, the requests naming an event."""
    return requests.groupBy("user_id").agg(F.count("event_id").alias("event_count"))
