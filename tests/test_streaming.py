"""Streams: any split into micro-batches, a restart and a replay give the batch result."""

import datetime as dt
import os
import shutil
import tempfile

from rsvpcast.operators.summaries import event_attendee_count, rsvp_triples
from rsvpcast.sinks.files import read_batches, write_batch
from rsvpcast.sources.topics import TopicSource, read_topic
from rsvpcast.streaming.rsvp_counts import latest_counts, rsvp_count_updates
from rsvpcast.streaming.windows import sliding_window

SCHEMA = "topic_partition int, record_offset bigint, arrived_at timestamp, record_key string, value string"


def write_chunks(spark, folder, lines, chunk, first=0, prefix="part"):
    base = dt.datetime(2012, 10, 1)
    rows = [(i % 2, i, base + dt.timedelta(minutes=i), None, v) for i, v in enumerate(lines, start=first)]
    for n, start in enumerate(range(0, len(rows), chunk)):
        spark.createDataFrame(rows[start:start + chunk], SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"{prefix}-{n:04d}"))
    return rows


# made-up attendee lines: repeats across files, a short line, a null, odd kinds
ATTENDEE_LINES = [
    "1,a,yes", "1,b,no", "1,a,yes", "2,a,maybe", "1,c,Yes", "short", None,
    "2,b,yes ", "1,a,yes", "3,,invited", "2,a,maybe", "1,d,yes,extra",
]


def expected_counts(lines):
    out = {}
    for v in lines:
        if v is None:
            continue
        f = v.split(",")
        if len(f) < 3:
            continue
        out[tuple(f[:3])] = out.get(tuple(f[:3]), 0) + 1
    return {k + (n,) for k, n in out.items()}


def test_replayed_batch_is_written_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "t")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    write_batch(df, path, 3)
    write_batch(df, path, 3)
    write_batch(df.limit(1), path, 4)
    assert read_batches(spark, path).count() == 3


def test_live_rsvp_counts_equal_batch_counts(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    rows = write_chunks(spark, folder, ATTENDEE_LINES, 3)
    out = os.path.join(tempfile.mkdtemp(prefix="live-"), "counts")
    stream = read_topic(spark, TopicSource("files", path=folder + "/*", max_files_per_trigger=1))
    q = (rsvp_count_updates(stream).writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, out, i))
         .option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    live = latest_counts(read_batches(spark, out), ["event_id", "attend_type"])
    log = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, event_attendee_count(rsvp_triples(log)).collect()))


def test_sliding_window_membership(spark):
    base = dt.datetime(2012, 11, 25, 0, 0, 0)
    times = [base + dt.timedelta(seconds=s) for s in [0, 59, 121, 299, 300, 3601]]
    df = spark.createDataFrame([(t,) for t in times], "arrived_at timestamp")
    got = sliding_window(df).collect()
    for t in times:
        holding = [r for r in got if r["window_start"] <= t < r["window_end"]]
        assert 2 <= len(holding) <= 3
    for r in got:
        expected = sum(1 for t in times if r["window_start"] <= t < r["window_end"])
        assert r["records"] == expected
        assert (r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds() % 120 == 0


def test_drain_and_stream_scoring_restart_without_new_messages(spark, small_dir):
    from rsvpcast.plans import streams

    first = sorted(map(tuple, streams.drain_topic_counts(spark, small_dir).collect()))
    again = sorted(map(tuple, streams.drain_topic_counts(spark, small_dir).collect()))
    assert first == again
    log = spark.read.parquet(os.path.join(small_dir, "topic_requests.parquet"))
    by_partition = {r["topic_partition"]: r["count"] for r in log.groupBy("topic_partition").count().collect()}
    assert {r[1]: r[2] for r in first if r[0] == "topic_requests"} == by_partition
    scored = sorted((r["user_id"], r["event_id"], r["user_interested"])
                    for r in streams.score_request_stream(spark, small_dir).collect())
    rescored = sorted((r["user_id"], r["event_id"], r["user_interested"])
                      for r in streams.score_request_stream(spark, small_dir).collect())
    assert scored == rescored


def test_request_logs_hold_every_request_once(spark, small_dir):
    from rsvpcast.plans.inputs import EventData
    from rsvpcast.plans.streams import request_event_log, request_log

    requests = EventData(spark, small_dir).requests.count()
    for log in (request_log, request_event_log, request_log):
        assert log(spark, small_dir).count() == requests
