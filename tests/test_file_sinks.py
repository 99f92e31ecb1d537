"""File sinks round-trip: snapshots in ORC and Parquet, headerless CSV export, debug dumps."""

import os
import tempfile

from rsvpcast.sinks.files import append_table, debug_dump, export_csv, snapshot_table
from rsvpcast.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_round_trip_and_replace(spark):
    df = spark.createDataFrame([("u1", 3, 1.5), ("u2", None, None)], "user_id string, n int, x double")
    for fmt in ["orc", "parquet"]:
        path = os.path.join(tempfile.mkdtemp(prefix=f"snap-{fmt}-"), "t")
        snapshot_table(df, path, fmt)
        assert rows(read_table(spark, path, fmt)) == rows(df)
        snapshot_table(df.limit(1), path, fmt)
        assert read_table(spark, path, fmt).count() == 1


def test_csv_export_is_headerless_and_complete(spark):
    df = spark.createDataFrame([(1, "a", 2.5), (0, "b", 0.0)], "label int, user_id string, f double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "features")
    export_csv(df, path)
    back = spark.read.schema("label int, user_id string, f double").csv(path)
    assert rows(back) == rows(df)


def test_debug_dump_only_when_enabled(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    folder = tempfile.mkdtemp(prefix="dbg-")
    debug_dump(df, None, "stage")
    assert os.listdir(folder) == []
    debug_dump(df, folder, "stage")
    back = spark.read.option("header", "true").csv(os.path.join(folder, "stage"))
    assert back.columns == ["k", "n"] and back.count() == 1


def test_append_adds_rows(spark):
    df = spark.createDataFrame([("2012-12-01 00:00:00", 5)], "time_stamp string, train_count bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="audit-"), "runs")
    append_table(df, path)
    append_table(df, path)
    assert read_table(spark, path).count() == 2
