"""Makes tables and the scalar functions callable from Spark SQL.

The functions are registered as SQL-bodied temporary functions, so queries
written in SQL get the same built-in expressions (and codegen) as the
DataFrame code. Their bodies state the same rules as the Column functions in
this package; the tests check that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# name -> (parameters, return type, body)
SQL_FUNCTIONS = {
    "gender_code": (
        "gender STRING", "INT",
        "CASE WHEN gender = 'male' THEN 1 WHEN gender = 'female' THEN 0 ELSE -1 END",
    ),
    "strict_int": (
        "text STRING", "INT",
        "CASE WHEN text RLIKE '^\\\\s*[+-]?[0-9]+\\\\s*$' THEN try_cast(trim(text) AS INT) END",
    ),
    "parse_start_time": (
        "text STRING", "TIMESTAMP_NTZ",
        "CASE WHEN length(text) = 24 AND text RLIKE "
        "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z' "
        "THEN try_cast(concat(substring(text, 1, 10), ' ', substring(text, 12, 8)) AS TIMESTAMP_NTZ) END",
    ),
    "parse_invite_time": (
        "text STRING", "TIMESTAMP_NTZ",
        "CASE WHEN text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}' "
        "THEN try_cast(substring(text, 1, 19) AS TIMESTAMP_NTZ) END",
    ),
    "location_similar": (
        "location STRING, city STRING, state STRING, country STRING", "INT",
        "CASE WHEN coalesce(contains(lower(location), lower(city)), false) "
        "OR coalesce(contains(lower(location), lower(state)), false) "
        "OR coalesce(contains(lower(location), lower(country)), false) THEN 1 ELSE 0 END",
    ),
    "start_month": ("ts TIMESTAMP_NTZ", "INT", "month(ts)"),
    "start_dayofweek": ("ts TIMESTAMP_NTZ", "INT", "weekday(ts) + 1"),
    "start_hour": ("ts TIMESTAMP_NTZ", "INT", "hour(ts)"),
    "age": ("birth_year STRING, as_of TIMESTAMP_NTZ", "INT", "year(as_of) - strict_int(birth_year)"),
    "member_years": ("joined_at STRING, as_of TIMESTAMP_NTZ", "INT", "year(as_of) - year(parse_start_time(joined_at))"),
    "days_ahead": ("since TIMESTAMP_NTZ, until TIMESTAMP_NTZ", "INT", "datediff(to_date(until), to_date(since))"),
    "elapsed_days": ("since TIMESTAMP_NTZ, until TIMESTAMP_NTZ", "INT", "CAST(timestampdiff(DAY, since, until) + 1 AS INT)"),
    "pack_common_words": (
        "line STRING", "STRING",
        "translate(regexp_replace(regexp_extract(line, '(?s)^(?:[^,]*,){9}(.*)$', 1), '^,+', ''), ',', '|')",
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Creates (or replaces) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)


def register_sql(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Registers each DataFrame as a temporary view and the scalar functions; returns the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_functions(spark)
    return list(tables)
