"""The locale lookup: a headerless tab-separated file of ``locale_id<TAB>locale``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.functions.profile import strict_int


def parse_locale_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(locale_id int, locale) rows; lines without an integer id are dropped.

    A name listed under two ids keeps both rows; names differing in case differ.
    """
    parts = F.split(F.col(line_col), "\t", -1)
    df = lines.select(
        strict_int(F.get(parts, F.lit(0))).alias("locale_id"),
        F.get(parts, F.lit(1)).alias("locale"),
    )
    return df.filter(F.col("locale_id").isNotNull())


def read_locale(spark: SparkSession, path: str) -> DataFrame:
    """Reads the lookup file at ``path``."""
    return parse_locale_lines(spark.read.text(path).withColumnRenamed("value", "line"))
