"""The salted join returns exactly the rows of a plain join, hot keys included."""

from pyspark.sql import functions as F

from rsvpcast.operators.skew import bucketed, heavy_keys, skew_safe_join


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_join_equals_plain_join(spark):
    # one key holds most rows on both sides; nulls and repeated rows included
    left = [("hot", str(i)) for i in range(300)] + [("a", "x"), ("a", "x"), ("b", "y"), (None, "z")]
    right = [("hot", f"e{i}", i % 2) for i in range(40)] + [("a", "e1", 1), ("c", "e2", 0), (None, "e3", 1)]
    l = spark.createDataFrame(left, "user_id string, friend_id string")
    r = spark.createDataFrame(right, "attend_user_id string, event_id string, flag int")
    for how in ["inner", "left"]:
        salted = skew_safe_join(l, r, "user_id", "attend_user_id", how, target_rows=500)
        plain = l.join(r, l.user_id == r.attend_user_id, how).drop("attend_user_id")
        assert rows(salted.select(*plain.columns)) == rows(plain)


def test_every_heavy_key_is_split_to_the_target(spark):
    # made-up keys: 1,200 of them make 400 pairs each, and one makes 60,000
    left = spark.range(24_000).selectExpr("cast(id % 1200 as string) k", "id x").union(
        spark.range(3_000).selectExpr("'hot' k", "id x"))
    right = spark.range(24_000).selectExpr("cast(id % 1200 as string) rk", "id y").union(
        spark.range(20).selectExpr("'hot' rk", "id y"))
    heavy = heavy_keys(left, right, "k", "rk", target_rows=100)
    assert heavy.count() == 1201
    dealt = bucketed(left, "k", heavy, F.col("_deal_left")).groupBy("k", "_salt").count()
    copied = bucketed(right, "rk", heavy, ~F.col("_deal_left")).groupBy("rk", "_salt").count()
    made = dealt.join(copied.toDF("k", "_salt", "copies"), ["k", "_salt"]).selectExpr("k", "count * copies as pairs")
    # rows are dealt by hash, so a bucket holds the target on average
    assert made.groupBy("k").agg(F.avg("pairs").alias("mean")).filter("mean > 200").count() == 0
    assert made.agg(F.sum("pairs")).first()[0] == 1200 * 400 + 60_000
    assert made.filter("k = 'hot'").agg(F.max("pairs")).first()[0] < 600
