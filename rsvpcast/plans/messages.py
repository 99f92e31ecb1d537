"""Publishing of the current records, so that a new store can start without the full history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast import schemas
from rsvpcast.operators.latest import latest_lines
from rsvpcast.operators.summaries import distinct_rows
from rsvpcast.plans.inputs import EventData
from rsvpcast.plans.store import Store
from rsvpcast.sinks.files import new_version, read_batches, write_batch
from rsvpcast.sinks.topics import publish_topic
from rsvpcast.sources.topics import TopicSource, read_topic
from rsvpcast.streaming.micro_batch import run_stream

# Topics whose records replace earlier ones with the same first field.
REPLACED = ("users", "events")


def publish_current(data: EventData, topic: str, **target: str) -> None:
    """Publishes one message per current record of ``topic``; ``target`` is that of :func:`publish_topic`.

    Users and events go out as the line last sent, other records as their fields.
    """
    names, least = schemas.TOPICS[topic]
    if topic in REPLACED:
        publish_topic(latest_lines(data.log(topic), least), ["value"], key="key", **target)
    else:
        publish_topic(distinct_rows(data.log(topic), topic), names, key=names[0], **target)


def publish_current_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the current records to one stream per topic and returns the messages as read back from them."""
    data = EventData(spark, source_dir)
    run = new_version(Store.for_source(spark, source_dir).path("published"))
    reading = []
    for topic in schemas.INGEST_TOPICS:
        publish_current(data, topic, path=f"{run}/streams/{topic}")
        reading.append(run_stream(
            read_topic(spark, TopicSource.files(f"{run}/streams/{topic}")), lambda messages: messages.select("record_key", "value"),
            lambda batch, batch_id, topic=topic: write_batch(batch, f"{run}/read/{topic}", batch_id),
            f"{run}/checkpoints/{topic}", available_now=True))
    for query in reading:
        query.awaitTermination()
    back = [read_batches(spark, f"{run}/read/{topic}", "record_key string, value string") for topic in schemas.INGEST_TOPICS]
    return reduce(DataFrame.unionByName, [
        messages.select(F.lit(topic).alias("topic"), "record_key", "value") for topic, messages in zip(schemas.INGEST_TOPICS, back)])
