"""File-based sinks on shared storage.

Micro-batch outputs are written to one folder per batch id, replacing that
folder on a retry, so a replayed batch leaves exactly one copy of its rows.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one batch's rows to ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All batches written by ``write_batch`` with their ``batch_id`` column.

    Missing folders read as an empty table when ``schema`` is given.
    """
    if not _exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    return spark.read.format(fmt).load(path)


def snapshot_table(df: DataFrame, path: str, fmt: str = "parquet", table: str | None = None) -> None:
    """Replaces the table at ``path`` (or the catalog table ``table``) with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)


def new_version(path: str) -> str:
    """A new folder under ``path`` for a table's next version; later versions sort last.

    Versions are never changed or removed, so a job that reads one is not disturbed.
    """
    return f"{path.rstrip('/')}/{time.time_ns():020d}"


def newest_version(spark: SparkSession, path: str, last_part: str) -> str | None:
    """The newest version under ``path`` whose part ``last_part``, written last, is complete."""
    if not _exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((status.getPath().getName() for status in fs.listStatus(hpath)), reverse=True)
    versions = (f"{path.rstrip('/')}/{name}" for name in names)
    return next((v for v in versions if _exists(spark, f"{v}/{last_part}/_SUCCESS")), None)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends ``df`` to the table at ``path``."""
    df.write.mode("append").format(fmt).save(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated text, replacing an earlier export."""
    df.write.mode("overwrite").option("header", "false").csv(path)


def export_features(features: DataFrame, path: str) -> None:
    """The feature table as headerless comma-separated text, replacing an earlier export."""
    export_csv(features, path)


def debug_dump(df: DataFrame, folder: str | None, stage: str) -> None:
    """When ``folder`` is set, writes a stage as CSV with a header under ``folder/stage``."""
    if folder:
        df.write.mode("overwrite").option("header", "true").csv(f"{folder.rstrip('/')}/{stage}")


def format_time(moment: dt.datetime) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text of a time."""
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def audit_row(spark: SparkSession, as_of: dt.datetime, count_df: DataFrame) -> DataFrame:
    """One (time_stamp, train_count) row from a one-row frame with column ``train_count``."""
    return count_df.select(F.lit(format_time(as_of)).alias("time_stamp"), F.col("train_count").cast("long"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return _exists(spark, path)


def audit_training_run(spark: SparkSession, features: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Appends (time_stamp, train_count) of a run over ``features`` to ``path``; returns the row."""
    row = audit_row(spark, as_of, features.agg(F.count(F.lit(1)).alias("train_count"))).collect()
    audit = spark.createDataFrame(row, "time_stamp string, train_count bigint")
    append_table(audit, path)
    return audit


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids written under ``path`` by ``write_batch``, from a folder listing."""
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{BATCH_COLUMN}="
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)
