"""Message logs and record streams.

A message log is a table with one row per stream message: ``topic_partition``,
``record_offset``, ``arrived_at``, ``record_key`` and ``value`` (the line).
Batch jobs read it as a table; streaming jobs read the same layout as an
unbounded source, either from Kafka (with the columns renamed) or from files
landing in a directory, always from the earliest message.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.schemas import MESSAGE_LOG_SCHEMA


def read_message_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored message log as a batch DataFrame."""
    return spark.read.format(fmt).load(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka's (partition, offset, timestamp, key, value) as a message log."""
    return df.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


@dataclass
class TopicSource:
    """Where a record stream comes from.

    ``kind`` is ``kafka`` (``options`` holds at least ``kafka.bootstrap.servers``
    and ``subscribe``) or ``files`` (``path`` is a directory, or a single file,
    of message-log files in ``fmt``).
    """

    kind: str
    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @classmethod
    def files(cls, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> "TopicSource":
        return cls("files", path=path, fmt=fmt, max_files_per_trigger=max_files_per_trigger)

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str, **options: str) -> "TopicSource":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
        opts.update(options)
        return cls("kafka", options=opts)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The stream as an unbounded message log, starting from the earliest message."""
    if source.kind == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in source.options.items():
            reader = reader.option(key, value)
        return from_kafka(reader.load())
    if source.kind != "files":
        raise ValueError(f"unknown stream source kind: {source.kind}")
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA).format(source.fmt)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    path = source.path
    if _is_file(spark, path):
        # A file stream watches a directory; a single file is read through a
        # glob that matches only it.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    for key, value in source.options.items():
        reader = reader.option(key, value)
    return reader.load(path)
