"""Column expressions on hand-built rows, including malformed ones."""

import datetime as dt


from rsvpcast.functions import (
    elapsed_days,
    gender_code,
    location_similar,
    pack_common_words,
    parse_invite_time,
    parse_start_time,
    start_facts,
    strict_int,
    truncated_number,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_start_time(spark):
    col = parse_start_time("v")
    assert one(spark, col, "2012-11-04T19:00:00.003Z") == dt.datetime(2012, 11, 4, 19, 0, 0)
    for bad in ["TBD", "None", "2012-02-30T10:00:00.000Z", "2012-11-04T19:00:00Z",
                "2012-11-04T19:00:00.003Z\n", "2012-11-04T24:00:00.000Z", "", None]:
        assert one(spark, col, bad) is None, bad


def test_parse_invite_time(spark):
    col = parse_invite_time("v")
    assert one(spark, col, "2012-10-30 23:53:05.754000+00:00") == dt.datetime(2012, 10, 30, 23, 53, 5)
    assert one(spark, col, "2012-10-30 15:53:05") == dt.datetime(2012, 10, 30, 15, 53, 5)
    for bad in ["bad", "2012-02-30 10:00:00", "2012/10/30 10:00:00", None]:
        assert one(spark, col, bad) is None, bad


def test_start_facts_weekday_is_iso(spark):
    facts = one(spark, start_facts(parse_start_time("v")), "2012-11-04T19:00:00.003Z")
    assert (facts["month"], facts["dayofweek"], facts["hour"]) == (11, 7, 19)


def test_elapsed_days_truncates_toward_zero(spark):
    end = dt.datetime(2012, 12, 1)
    col = elapsed_days(parse_invite_time("v"), end)
    assert one(spark, col, "2012-11-29 18:00:00") == 2      # 30 hours earlier
    assert one(spark, col, "2012-11-30 23:00:00") == 1      # 1 hour earlier
    assert one(spark, col, "2012-12-02 10:00:00") == 0      # 34 hours later
    assert one(spark, col, "bad") is None


def test_pack_common_words(spark):
    col = pack_common_words("v")
    head = "1,2,3,4,5,6,7,8,9"
    assert one(spark, col, head + ",,,0,,5") == "0||5"
    assert one(spark, col, head + ",2,0,1") == "2|0|1"
    assert one(spark, col, head + ",,") == ""
    assert one(spark, col, head) == ""
    assert one(spark, col, head + ",|x,,y") == "|x||y"


def test_lenient_numbers(spark):
    assert one(spark, strict_int("v"), " 1990 ") == 1990
    for bad in ["None", "", "1990.5", "19x0", None]:
        assert one(spark, strict_int("v"), bad) is None
    assert one(spark, truncated_number("v"), "330.5") == 330
    assert one(spark, truncated_number("v"), "-240") == -240
    assert one(spark, truncated_number("v"), "-0.5") == 0
    assert one(spark, truncated_number("v"), "None") is None


def test_gender_code(spark):
    assert [one(spark, gender_code("v"), g) for g in ["male", "female", "Male", "", None]] == [1, 0, -1, -1, -1]


def test_location_similar(spark):
    df = spark.createDataFrame(
        [("Toronto  Ontario", "toronto", "ON", "Canada"),
         ("Medan  Indonesia", "", "", ""),
         ("", "Toronto", "x", "y"),
         ("Évry  FRANCE", "évry", "", "")],
        "loc string, city string, state string, country string",
    )
    loose = [r[0] for r in df.select(location_similar("loc", "city", "state", "country")).collect()]
    strict = [r[0] for r in df.select(location_similar("loc", "city", "state", "country", False)).collect()]
    assert loose == [1, 1, 0, 1]
    assert strict == [1, 0, 0, 1]
