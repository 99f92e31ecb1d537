"""Event clustering by word counts with k-means.

Vectors are the 101 word counts of each event. Fits run on MLlib; costs are
computed on the executors against the fitted centres (``k`` rows, so sending
them along is bounded by ``k``), in one pass over the data for all fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 35
FINAL_SEED = 1
SWEEP_SEED = 7
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 37
MAX_ITER = 20
TOLERANCE = 1e-4


def as_vectors(df: DataFrame, array_col: str = "words", vector_col: str = "features") -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def sample_rows(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row kept independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def fit_kmeans(vectors: DataFrame, k: int, seed: int, max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> KMeansModel:
    """k-means with squared Euclidean distance on the ``words`` arrays.

    Rows are compared one by one, as the solver for blocks fails when ``k`` exceeds the distinct vectors.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                predictionCol="prediction", distanceMeasure="euclidean", solver="row")
    return km.fit(as_vectors(vectors))


def centres_of(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def nearest_distance(words: Column, centres: list[list[float]]) -> Column:
    """Squared distance of ``words`` to the nearest of ``centres``."""
    lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return F.array_min(F.transform(lit, lambda c: squared_distance(words, c)))


def clustering_cost(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    """One row: cost (sum of nearest squared distances), vectors and centres."""
    return vectors.agg(
        F.coalesce(F.sum(nearest_distance(F.col("words"), centres)), F.lit(0.0)).alias("cost"),
        F.count(F.lit(1)).alias("vectors"),
    ).select("cost", "vectors", F.lit(len(centres)).alias("centres"))


def model_costs(models: list[KMeansModel], vectors: DataFrame) -> list[float]:
    """For each model, the sum over ``vectors`` of the squared distance to its nearest centre.

    One pass over the vectors serves all models. Only one sum per partition and model is moved.
    """
    centres = [np.array(centres_of(model)) for model in models]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(len(centres))
        for batch in batches:
            words = batch.column("words")
            rows = words.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(words), -1)
            if not len(rows):
                continue
            for i, places in enumerate(centres):
                nearest = np.argmin((places ** 2).sum(axis=1) - 2 * rows @ places.T, axis=1)
                costs[i] += ((rows - places[nearest]) ** 2).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(costs)), pa.int32()), pa.array(costs)], names=["model", "cost"])

    parts = vectors.select("words").mapInArrow(add_up, "model int, cost double")
    found = {row["model"]: row["cost"] for row in parts.groupBy("model").agg(F.sum("cost").alias("cost")).collect()}
    return [found.get(i, 0.0) for i in range(len(models))]


def model_cost(model: KMeansModel, vectors: DataFrame) -> float:
    """Sum over ``vectors`` of the squared distance to the model's nearest centre."""
    return model_costs([model], vectors)[0]


def kmeans_elbow(
    vectors: DataFrame, ks: list[int], fraction: float = SAMPLE_FRACTION,
    sample_seed: int = SAMPLE_SEED, fit_seed: int = SWEEP_SEED, concurrent_fits: int = 8,
) -> DataFrame:
    """(k, cost): fitted on a sample, cost measured on all vectors.

    Each k is an independent fit over the cached sample; up to ``concurrent_fits``
    of them run at once so small jobs share the cluster instead of queueing. One
    pass over all vectors then gives every cost.
    """
    spark = vectors.sparkSession
    sample = sample_rows(vectors, fraction, sample_seed).persist()
    try:
        # No clustering can be fitted on an empty sample.
        if sample.isEmpty():
            return spark.createDataFrame([(k, None) for k in ks], "k int, cost double")
        with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
            models = list(pool.map(lambda k: fit_kmeans(sample, k, fit_seed), ks))
    finally:
        sample.unpersist()
    costs = list(zip(ks, model_costs(models, vectors)))
    return spark.createDataFrame(costs, "k int, cost double")


def assign_clusters(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """(event_id, prediction): the nearest centre of each event, ties to the lower index."""
    return model.transform(as_vectors(vectors)).select("event_id", F.col("prediction").cast("int"))
