"""Event clustering jobs.

The final fit (k = 35, seed 1) is saved in the store so that assignments and
centres always come from the same fit; a later run reuses it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.ml import clustering as C
from rsvpcast.operators.words import event_word_vectors
from rsvpcast.plans.inputs import EventData
from rsvpcast.plans.store import Store
from rsvpcast.sinks.files import exists

ELBOW_KS = list(range(2, 37))


def _vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_word_vectors(EventData(spark, source_dir).log("events"))


def event_word_vectors_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clustering input: one 101-element word-count array per event."""
    return _vectors(spark, source_dir)


def final_model(spark: SparkSession, source_dir: str, k: int = C.DEFAULT_K, seed: int = C.FINAL_SEED) -> KMeansModel:
    """The final fit over the current events, fitted and saved when they have changed."""
    messages = EventData(spark, source_dir).log("events")
    state = messages.agg(F.count("*"), F.expr("bit_xor(xxhash64(topic_partition, record_offset, arrived_at))")).first()
    path = Store.for_source(spark, source_dir).model(f"kmeans_k{k}_seed{seed}_{state[0]}_{state[1] or 0}")
    if exists(spark, path):
        return KMeansModel.load(path)
    vectors = _vectors(spark, source_dir).persist()
    try:
        model = C.fit_kmeans(vectors, k, seed)
    finally:
        vectors.unpersist()
    model.write().overwrite().save(path)
    return KMeansModel.load(path)


def cluster_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event's cluster (0-34) in the final fit."""
    return C.assign_clusters(final_model(spark, source_dir), _vectors(spark, source_dir))


def cluster_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final fit's centres with the number of events nearest to each."""
    model = final_model(spark, source_dir)
    centres = C.centres_of(model)
    table = spark.createDataFrame(list(enumerate(centres)), "cluster int, center array<double>")
    sizes = C.assign_clusters(model, _vectors(spark, source_dir)).groupBy(
        F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("events"))
    return table.join(F.broadcast(sizes), "cluster", "left").select(
        "cluster", "center", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


def most_frequent(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The value that most rows of each group have, without blank ones; ties go to the smaller."""
    counts = rows.filter(F.trim(value) != "").groupBy(group, value).agg(F.count("*").alias("_rows"))
    return counts.groupBy(group).agg(F.min_by(value, F.struct(-F.col("_rows"), value)).alias(f"top_{value}"))


def event_cluster_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cluster's centre, number of events, most frequent city and country, and RSVPs."""
    data = EventData(spark, source_dir)
    members = cluster_events(spark, source_dir).withColumnRenamed("prediction", "cluster")
    places = members.join(data.latest_events.select("event_id", "city", "country"), "event_id")
    answers = data.triples.groupBy("event_id").agg(F.count("*").alias("rsvps"))
    rsvps = members.join(answers, "event_id").groupBy("cluster").agg(F.sum("rsvps").alias("rsvps"))
    found = cluster_centers(spark, source_dir)
    for part in (most_frequent(places, "cluster", "city"), most_frequent(places, "cluster", "country"), rsvps):
        found = found.join(F.broadcast(part), "cluster", "left")
    return found.fillna(0, ["rsvps"]).select("cluster", "center", "events", "top_city", "top_country", "rsvps")


def kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost for k = 2 to 36, fitted on a 10% sample and measured on all events."""
    return C.kmeans_elbow(_vectors(spark, source_dir), ELBOW_KS)


def sample_event_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 10% sample of the event vectors without replacement, seed 37."""
    return C.sample_rows(_vectors(spark, source_dir))


def clustering_cost_fixed_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of all event vectors against the vectors of the 35 smallest event ids."""
    vectors = _vectors(spark, source_dir)
    first = vectors.orderBy("event_id").limit(C.DEFAULT_K).collect()
    centres = [list(r["words"]) for r in first]
    return C.clustering_cost(vectors, centres)
