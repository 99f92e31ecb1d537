"""Equi-joins that stay balanced when some keys hold a large share of rows.

One friend can be followed by a large part of all users, and one event can hold
a tenth of all RSVPs. In a plain shuffle join every row of such a key, and every
pair it makes, lands in one task. ``skew_safe_join`` counts the pairs each key
makes, deals the rows of one side of a heavy key to as many buckets as the pairs
need, and copies the key's rows on the other side to each bucket. Rows are dealt
by a hash of their values, so a task repeated after an executor loss deals them
as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Joined rows of one key that one bucket should make.
TARGET_ROWS = 2_000_000


def heavy_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
               target_rows: int = TARGET_ROWS) -> DataFrame:
    """(_key, _buckets, _deal_left) of every key that makes more than ``target_rows`` joined rows.

    The side with more rows is dealt and the other copied. A left join always
    deals the left side, so that each of its rows meets all its partners.
    """
    def counts(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(name))

    both = counts(left, left_key, "_left").join(counts(right, right_key, "_right"), "_key")
    deal_left = F.lit(True) if how == "left" else F.col("_left") >= F.col("_right")
    dealt = F.when(deal_left, F.col("_left")).otherwise(F.col("_right"))
    needed = F.ceil(F.col("_left").cast("double") * F.col("_right") / target_rows)
    return both.filter(needed > 1).select("_key", F.least(needed, dealt).cast("int").alias("_buckets"), deal_left.alias("_deal_left"))


def bucketed(df: DataFrame, key: str, heavy: DataFrame, dealt: Column) -> DataFrame:
    """``df`` with ``_salt``: one bucket for rows of a dealt side, every bucket for a copied one."""
    one = F.array(F.pmod(F.xxhash64(*df.columns), F.col("_buckets")).cast("int"))
    every = F.sequence(F.lit(0), F.col("_buckets") - 1)
    salts = F.when(F.col("_buckets").isNull(), F.array(F.lit(0))).when(dealt, one).otherwise(every)
    joined = df.join(heavy, F.col(key) == F.col("_key"), "left")
    return joined.select(*df.columns, F.explode(salts).alias("_salt"))


def skew_safe_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                   target_rows: int = TARGET_ROWS) -> DataFrame:
    """Joins ``left`` to ``right`` on ``left_key == right_key``.

    ``how`` is ``inner`` or ``left`` (rows of ``left`` are preserved). The
    result has the columns of both sides without ``right_key``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    heavy = heavy_keys(left, right, left_key, right_key, how, target_rows)
    dealt = bucketed(left, left_key, heavy, F.col("_deal_left"))
    partners = bucketed(right, right_key, heavy, ~F.col("_deal_left"))
    partners = partners.withColumnRenamed(right_key, "_partner").withColumnRenamed("_salt", "_partner_salt")
    same = (F.col(left_key) == F.col("_partner")) & (F.col("_salt") == F.col("_partner_salt"))
    return dealt.join(partners, same, how).drop("_salt", "_partner", "_partner_salt")
