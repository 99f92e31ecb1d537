"""SQL registration, table readers, counted upserts, message publishing and key filters."""

import os
import tempfile

from pyspark.sql import functions as F

from rsvpcast import functions as RF
from rsvpcast import schemas
from rsvpcast.functions.sql import register_sql
from rsvpcast.operators.decode import decode_topic
from rsvpcast.operators.filters import require_keys
from rsvpcast.sinks.counted import counted_upsert
from rsvpcast.sinks.topics import publish_topic
from rsvpcast.sources.tables import event_words_as_array, read_event_words, read_table

VALUES = ["male", "female", "Male", "", None, " 1990 ", "19.5", "2012-11-04T19:00:00.003Z",
          "2012-02-30T10:00:00.000Z", "2012-11-04T19:00:00.003Z\n", "2012-10-30 23:53:05.754+00:00", "bad"]


def test_sql_functions_agree_with_columns(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    register_sql(spark, {"vals": df})
    via_sql = spark.sql(
        "SELECT v, gender_code(v) g, strict_int(v) i, parse_start_time(v) s, parse_invite_time(v) t, "
        "location_similar('Toronto  ON', v, 'zz', 'zz') l FROM vals").collect()
    via_cols = df.select(
        "v", RF.gender_code("v").alias("g"), RF.strict_int("v").alias("i"),
        RF.parse_start_time("v").alias("s"), RF.parse_invite_time("v").alias("t"),
        RF.location_similar(F.lit("Toronto  ON"), F.col("v"), F.lit("zz"), F.lit("zz")).alias("l")).collect()
    assert sorted(map(tuple, via_sql), key=repr) == sorted(map(tuple, via_cols), key=repr)


def test_counted_upsert(spark):
    batch1 = spark.createDataFrame([("1", "2"), ("1", "2"), ("1", "3")], "user_id string, friend_id string")
    batch2 = spark.createDataFrame([("1", "2"), ("2", " ")], "user_id string, friend_id string")
    table = counted_upsert(counted_upsert(None, batch1), batch2)
    assert sorted(map(tuple, table.collect())) == [("1", "2", 3), ("1", "3", 1), ("2", " ", 1)]


def test_publish_then_decode_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="msgs-"), "user_friends")
    edges = spark.createDataFrame([("1", "2"), ("3", None)], "user_id string, friend_id string")
    publish_topic(edges, ["user_id", "friend_id"], key="user_id", path=folder)
    log = read_table(spark, folder).select(
        F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("record_offset"), "value")
    back = decode_topic(log, "user_friends", keep=[]).collect()
    assert sorted(map(tuple, back)) == [("1", "2"), ("3", "")]


def test_read_event_words(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    header = ["event_id", "user_id", "start_time", "city", "state", "zip", "country", "lat", "lng"] + schemas.WORD_COUNT_FIELDS
    row = ["e1", "u", "TBD", "c", "s", "z", "k", "1", "2"] + [str(i % 3) for i in range(101)]
    with open(os.path.join(folder, "words.csv"), "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(row) + "\n")
    words = event_words_as_array(read_event_words(spark, folder)).first()
    assert words["event_id"] == "e1" and words["words"] == [float(i % 3) for i in range(101)]


def test_require_keys(spark):
    df = spark.createDataFrame([("a", "x"), (None, "y"), ("b", ""), ("c", None)], "k string, c string")
    assert sorted(map(tuple, require_keys(df, ["k"], ["c"]).collect())) == [("a", "x")]


def test_event_word_vectors_brute_force(spark):
    import datetime as dt
    import re

    from rsvpcast.operators.words import event_word_vectors

    head = "e{},u,2012-11-04T19:00:00.003Z,c,s,z,k,1,2"
    counts = [str(i % 4) for i in range(101)]
    # made-up event lines: a full one, a newer replacement, an empty count, a
    # non-number, a leading empty count field, extra fields, a short line, a tab
    lines = [
        (1, head.format(1) + "," + ",".join(counts)),
        (2, head.format(1) + "," + ",".join(reversed(counts))),
        (1, head.format(2) + "," + ",".join(counts[:50] + [""] + counts[51:])),
        (1, head.format(3) + "," + ",".join(counts[:10] + ["x1"] + counts[11:])),
        (1, head.format(4) + ",," + ",".join(counts[:100])),
        (1, head.format(5) + "," + ",".join(counts) + ",9,9"),
        (1, head.format(6) + "," + ",".join(counts[:40])),
        (1, head.format(7) + "," + ",".join(["\t3"] + counts[1:])),
    ]
    base = dt.datetime(2012, 10, 1)
    log = spark.createDataFrame(
        [(0, i, base + dt.timedelta(minutes=m), None, v) for i, (m, v) in enumerate(lines)],
        "topic_partition int, record_offset bigint, arrived_at timestamp, record_key string, value string")
    got = {r["event_id"]: r["words"] for r in event_word_vectors(log).collect()}
    number = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
    latest = {}
    for i, (m, v) in enumerate(lines):
        f = v.split(",")
        if len(f) >= 110 and (f[0] not in latest or (m, v) > latest[f[0]]):
            latest[f[0]] = (m, v)
    want = {}
    for eid, (_, v) in latest.items():
        c = v.split(",")[9:110]
        if all(number.fullmatch(x) for x in c):
            want[eid] = [float(x) for x in c]
    assert got == want
    assert set(want) == {"e1", "e5", "e7"}
