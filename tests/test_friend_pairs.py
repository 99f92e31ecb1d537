"""Friends' RSVPs are joined without moving the pairs that popular friends and busy users make."""

from pyspark.sql import functions as F

from rsvpcast.operators import features, summaries


def tables(spark):
    # made-up ids: everybody follows the blank friend, who answered 300 events; some friends share events with it
    edges = [(f"u{i}", "") for i in range(200)] + [(f"u{i}", f"f{i % 7}") for i in range(200)] + [("", "f1"), ("u1", "none")]
    status = [(f"e{i}", "", i % 2, 1, 0, 0) for i in range(300)] + [(f"e{i}", f"f{i % 7}", 0, 1, i % 3 % 2, 0) for i in range(0, 400, 9)]
    return (spark.createDataFrame(edges, "user_id string, friend_id string"),
            spark.createDataFrame(status, "event_id string, attend_user_id string, invited int, attended int, not_attended int, maybe_attended int"))


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def moved_rows(df):
    """Rows that the shuffles of an executed plan wrote."""
    df.collect()
    found, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif name == "ShuffleExchangeExec":
            found += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def test_summary_is_whole_whichever_friends_are_kept_in_memory(spark):
    edges, status = tables(spark)
    plain = edges.join(status, edges.friend_id == status.attend_user_id)
    counts = [F.sum(flag).alias(flag) for flag in summaries.FLAGS]
    for most in (0, 40, 310, 10_000):
        found = summaries.friend_rsvps(edges, status, most=most)
        assert rows(found) == rows(plain.select(found.columns))
        assert rows(summaries.friend_attend_summary(edges, status, most=most)) == rows(plain.groupBy("user_id", "event_id").agg(*counts))


def test_pairs_of_popular_friends_are_not_moved(spark):
    edges, status = tables(spark)
    assert summaries.friend_attend_summary(edges, status).count() > 60_000
    assert moved_rows(summaries.friend_attend_summary(edges, status)) < 5_000


def test_pairs_of_crowded_friends_are_made_in_groups(spark):
    edges, status = tables(spark)
    # made-up ids: two friends with long lists share followers and events; one user is null
    edges = edges.union(spark.createDataFrame([(f"u{i}", "g") for i in range(0, 200, 3)] + [(None, "")], edges.schema))
    status = status.union(spark.createDataFrame([(f"e{i}", "g", 1, 0, 0, i % 2) for i in range(100, 350)], status.schema))
    edges = edges.withColumn("size", F.length("user_id"))
    plain = edges.join(status, edges.friend_id == status.attend_user_id)
    counts = [F.sum(flag).alias(flag) for flag in summaries.FLAGS]
    crowded = {"long_list": 200, "group": 1_000}
    assert summaries.plan_friend_pairs(edges, status, 1_000, **crowded).crowded.count() == 2
    found = summaries.friend_rsvps(edges, status, **crowded)
    assert sorted(map(repr, rows_of(found))) == sorted(map(repr, rows_of(plain.select(found.columns))))
    found = summaries.friend_attend_summary(edges, status, keep=("size",), **crowded)
    assert sorted(map(repr, rows_of(found))) == sorted(map(repr, rows_of(plain.groupBy("user_id", "event_id", "size").agg(*counts))))


def test_pairs_of_crowded_friends_take_little_space(spark, tmp_path):
    # made-up ids: 1,500 users follow a friend who answered 1,500 events
    edges = spark.range(1_500).selectExpr("cast(hash(id) as string) user_id", "'' friend_id")
    status = spark.range(1_500).selectExpr("cast(hash(-id) as string) event_id", "'' attend_user_id", "1 invited",
                                           "cast(id % 2 as int) attended", "0 not_attended", "0 maybe_attended")
    for n, found in enumerate((summaries.friend_rsvps(edges, status), summaries.friend_attend_summary(edges, status))):
        found.write.parquet(f"{tmp_path}/{n}")
        assert spark.read.parquet(f"{tmp_path}/{n}").count() == 1_500 ** 2
        assert sum(part.stat().st_size for part in (tmp_path / str(n)).glob("*.parquet")) < 1_500 ** 2 / 2


def test_friends_at_events_expands_the_smaller_side(spark):
    # made-up ids: u asks about 300 events and has 300 friends, each of whom answered two events
    pairs = spark.createDataFrame([("u", f"e{i}") for i in range(300)] + [("v", "e1")], "user_id string, event_id string")
    edges = spark.createDataFrame([("u", f"f{i}") for i in range(300)] + [("v", "f1"), ("w", "f1")], "user_id string, friend_id string")
    rsvps = spark.createDataFrame([(f"f{i}", f"e{i * k}") for i in range(300) for k in (1, 2)], "friend_id string, event_id string")
    plain = pairs.join(edges, "user_id").join(rsvps, ["friend_id", "event_id"])
    found = features.friends_at_events(pairs, edges, rsvps)
    assert rows(found.select(plain.columns)) == rows(plain)
    assert moved_rows(found) < 10_000


def test_space_per_pair_does_not_grow_with_the_events_of_a_crowded_friend(spark, tmp_path):
    # made-up ids: 512 users follow a friend who answered so many events that a group may make only two pairs for each
    edges = spark.range(512).selectExpr("cast(hash(id) as string) user_id", "'' friend_id", "cast(id % 90 as int) size")
    status = spark.range(3_000).selectExpr("cast(hash(-id) as string) event_id", "'' attend_user_id", "1 invited",
                                           "cast(id % 2 as int) attended", "0 not_attended", "0 maybe_attended")
    summaries.friend_attend_summary(edges, status, keep=("size",), group=6_000).coalesce(1).write.parquet(f"{tmp_path}/found")
    found = spark.read.parquet(f"{tmp_path}/found")
    assert found.distinct().count() == 512 * 3_000
    assert sum(file.stat().st_size for file in tmp_path.glob("found/*.parquet")) < 0.5 * 512 * 3_000
