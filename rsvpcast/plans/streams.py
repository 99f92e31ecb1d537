"""Streaming jobs over the message logs, each run to the current end of its streams.

Every job reads its topics as streams from the earliest message, checkpoints
offsets and state in the store, and returns what it has written so far. Run
again, a job resumes from its checkpoint and only processes new messages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.ml import interest
from rsvpcast.operators.decode import decode_requests
from rsvpcast.plans.consolidate import use_stored_summaries
from rsvpcast.plans.inputs import TOPIC_TABLES, EventData, table_path
from rsvpcast.plans.requests import request_event_log_rows, request_log_rows
from rsvpcast.plans.scoring import PREDICTION_SCHEMA, score_batch
from rsvpcast.plans.store import Store
from rsvpcast.plans.training import Release, ensure_model, newest_release
from rsvpcast.sinks.files import read_batches, write_batch
from rsvpcast.sources.topics import TopicSource, read_topic
from rsvpcast.streaming import ingest as I
from rsvpcast.streaming.micro_batch import DEFAULT_INTERVAL, process_batches
from rsvpcast.streaming.rsvp_counts import latest_counts, rsvp_count_updates
from rsvpcast.streaming.windows import sliding_window


def topic_source(source_dir: str, topic: str) -> TopicSource:
    return TopicSource.files(table_path(source_dir, TOPIC_TABLES[topic]))


# Uncompacted micro-batches a topic may accumulate before an ingest run folds them.
COMPACT_AFTER_BATCHES = 16


def run_ingest(
    spark: SparkSession, source_dir: str, topics: list[str], compact_after: int | None = COMPACT_AFTER_BATCHES,
) -> Store:
    """Runs the ingest of ``topics`` to the current end of their streams.

    Topics with at least ``compact_after`` partial-count batches since their
    last compaction are then folded into their base snapshot, so reads do not
    grow with the number of batches (None turns this off).
    """
    store = Store.for_source(spark, source_dir)
    queries = [I.start_ingest(spark, topic_source(source_dir, t), t, store) for t in topics]
    for q in queries:
        q.awaitTermination()
    if compact_after is not None:
        for t in topics:
            if I.pending_batches(spark, store, t) >= compact_after:
                I.compact(spark, store, t)
    return store


def _ingest_job(topic: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = run_ingest(spark, source_dir, [topic])
        return I.counted_table(spark, store, topic).select(*I.record_columns(topic), "counter_value")

    job.__name__ = f"ingest_{topic}"
    job.__doc__ = f"Loads the {topic} stream into its counted table and returns the table."
    return job


ingest_users = _ingest_job("users")
ingest_user_friends = _ingest_job("user_friends")
ingest_events = _ingest_job("events")
ingest_event_attendees = _ingest_job("event_attendees")
ingest_train = _ingest_job("train")


def ingest_all_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the five ingests; per topic, messages read, rejected, stored rows and counter sum."""
    store = run_ingest(spark, source_dir, schemas.INGEST_TOPICS)
    parts = []
    for topic in schemas.INGEST_TOPICS:
        stats = I.ingest_stats(spark, store, topic).agg(
            F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
            F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
        )
        stored = I.counted_table(spark, store, topic).agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.coalesce(F.sum("counter_value"), F.lit(0)).cast("long").alias("sum_counter"),
        )
        parts.append((topic, stats.first(), stored.first()))
    rows = [(t, s["messages"], s["rejected"], c["stored_rows"], c["sum_counter"]) for t, s, c in parts]
    return spark.createDataFrame(rows, "topic string, messages bigint, rejected bigint, stored_rows bigint, sum_counter bigint")


def ingest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the five ingests and returns their quarantined messages."""
    store = run_ingest(spark, source_dir, schemas.INGEST_TOPICS)
    frames = [I.rejects_table(spark, store, t) for t in schemas.INGEST_TOPICS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


DRAIN_SCHEMA = "topic_partition int, messages bigint, first_offset bigint, last_offset bigint"


def drain_topic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads all six streams to their end; messages and offset range per topic and partition."""
    store = Store.for_source(spark, source_dir)
    queries = []
    for topic, table in TOPIC_TABLES.items():
        path = store.path("drain", table)

        def handle(batch: DataFrame, batch_id: int, path: str = path) -> None:
            per_partition = batch.groupBy("topic_partition").agg(
                F.count(F.lit(1)).alias("messages"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
            )
            write_batch(per_partition, path, batch_id)

        stream = read_topic(spark, topic_source(source_dir, topic))
        queries.append(process_batches(stream, handle, store.checkpoint(f"drain_{table}"), available_now=True))
    for q in queries:
        q.awaitTermination()
    frames = []
    for table in TOPIC_TABLES.values():
        partials = read_batches(spark, store.path("drain", table), DRAIN_SCHEMA)
        frames.append(partials.groupBy("topic_partition").agg(
            F.sum("messages").cast("long").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        ).select(F.lit(table).alias("topic"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def request_sliding_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per 5-minute window sliding every 2 minutes, by message time."""
    store = Store.for_source(spark, source_dir)
    path = store.path("windows", "requests")
    counts = sliding_window(read_topic(spark, topic_source(source_dir, "requests")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    q = (counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", store.checkpoint("request_windows"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    updates = read_batches(spark, path, "window_start timestamp, window_end timestamp, records bigint")
    final = latest_counts(updates, ["window_start"])
    return final.select("window_start", "window_end", F.col("records").alias("requests"))


def event_attendee_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """RSVP counts per event and attend_type kept up to date from the attendee stream."""
    store = Store.for_source(spark, source_dir)
    path = store.path("live_counts", "event_attendee_count")
    updates = rsvp_count_updates(read_topic(spark, topic_source(source_dir, "event_attendees")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    q = (updates.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", store.checkpoint("event_attendee_count"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = read_batches(spark, path, "event_id string, attend_type string, attend_count bigint")
    return latest_counts(emitted, ["event_id", "attend_type"])


STREAM_PREDICTIONS = "stream_predictions"
STREAM_SCHEMA = f"{PREDICTION_SCHEMA}, topic_partition int, record_offset bigint, stored_event_count bigint, release string"

# Lookup view -> the key every micro-batch joins it on.
LOOKUP_KEYS = {
    "profiles": ["user_id"],
    "friend_counts": ["user_id"],
    "history": ["user_id"],
    "user_event_counts": ["user_id"],
    "event_rsvps": ["event_id"],
    "edges": ["user_id"],
    "status": ["event_id", "attend_user_id"],
}


class ScoringInputs:
    """The lookups, mean age and model that a scoring stream applies.

    They are replaced together, before the next micro-batch, once a newer release
    is published. Lookups are partitioned by the key micro-batches
    join them on and kept in the executors; a lost one is read again.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: Store):
        self.spark, self.source_dir, self.store = spark, source_dir, store
        self.release: Release | None = None
        self.kept: list[DataFrame] = []

    def refresh(self) -> None:
        release = newest_release(self.spark, self.store)
        if release == self.release:
            return
        self.data = use_stored_summaries(EventData(self.spark, self.source_dir), self.store, release.summaries)
        self.mean_age = release.mean_age
        self.model = interest.ModelCache(release.model, ttl_seconds=float("inf"))
        self.model.get()
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # First, because Spark would answer an equal plan over the grown logs from the old cache.
        for frame in self.kept:
            frame.unpersist()
        self.kept = []
        for view, keys in LOOKUP_KEYS.items():
            self.kept.append(getattr(self.data, view).repartition(partitions, *keys).persist())
            setattr(self.data, view, self.kept[-1])
        self.release = release


def start_scoring_stream(
    spark: SparkSession, source_dir: str, store: Store, source: TopicSource | None = None,
    interval: str | None = DEFAULT_INTERVAL, available_now: bool = False,
):
    """Starts the request-scoring stream: each micro-batch is scored like a batch of its own."""
    ensure_model(EventData(spark, source_dir), store)
    inputs = ScoringInputs(spark, source_dir, store)
    stream = read_topic(spark, source or topic_source(source_dir, "requests"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        inputs.refresh()
        requests = decode_requests(batch).persist()
        try:
            score_batch(inputs.data, store, requests, batch_id, inputs.model, inputs.mean_age,
                        dt.datetime.now(dt.timezone.utc), predictions=STREAM_PREDICTIONS, release=inputs.release.name)
        finally:
            requests.unpersist()

    return process_batches(stream, handle, store.checkpoint("score_requests"), interval=interval,
                           available_now=available_now)


def _logged_requests(spark: SparkSession, source_dir: str, name: str, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Appends new requests, shaped by ``shape``, to the log table ``name`` and returns the table.

    Each micro-batch has a folder of its own, so a replayed one adds nothing twice.
    """
    store = Store.for_source(spark, source_dir)
    process_batches(
        read_topic(spark, topic_source(source_dir, "requests")),
        lambda batch, batch_id: write_batch(shape(decode_requests(batch)), store.log(name), batch_id),
        store.checkpoint(name), available_now=True).awaitTermination()
    schema = shape(EventData(spark, source_dir).requests).schema
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    return read_batches(spark, store.log(name), columns).drop("batch_id")


def request_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logs every request's user, event, invitation flag and time stamp."""
    return _logged_requests(spark, source_dir, "received_requests", request_log_rows)


def request_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logs every request's event fields."""
    return _logged_requests(spark, source_dir, "received_request_events", request_event_log_rows)


def score_request_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores the request stream micro-batch by micro-batch; returns every prediction so far."""
    store = Store.for_source(spark, source_dir)
    q = start_scoring_stream(spark, source_dir, store, available_now=True)
    q.awaitTermination()
    scored = read_batches(spark, store.log(STREAM_PREDICTIONS), STREAM_SCHEMA)
    return scored.select("user_id", "event_id", "user_interested", "prediction_time")


def train_update_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the train ingest and returns its new-training-data markers.

    One (time_stamp, done = 0) row per micro-batch that brought at least one
    accepted training row; a scheduler watching this table knows when a new
    training run is due.
    """
    store = run_ingest(spark, source_dir, ["train"])
    return I.train_markers(spark, store)
