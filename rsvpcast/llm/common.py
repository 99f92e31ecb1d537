"""Helpers shared by the text operators."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.plans.store import shared_dir
from rsvpcast.session import dropped_shuffles

# Word separators: space and the ASCII controls tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document: CRC-32 of its id as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores put in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def hand_over_in_parts(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let the session hand Python workers at most ``size`` bytes of rows at a time.

    By default a batch holds 10,000 rows, which with long texts is a whole task's
    input, held several times over by Spark and the workers. Results don't
    depend on this setting; a smaller one stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(re.match(r"-?\d+", spark.conf.get(name))[0])
    if not 0 < now <= size:
        spark.conf.set(name, size)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read back.

    Later steps then neither recompute it nor depend on the executor that made
    it, and what was shuffled to make it is removed. The folder is new for each call.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-work/{name}-{uuid.uuid4().hex}"
    with dropped_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, size: int, strata: str | None = None, key: str = "doc_id") -> DataFrame:
    """At most ``size`` distinct keys of each stratum, chosen by a hash of the key.

    Each stratum's keys fall into ``size`` buckets and the smallest hash of each
    bucket is taken, so only ``size`` hashes per stratum reach the driver and
    the same table always gives the same sample.
    """
    mark = F.xxhash64(F.col(key))
    groups = [F.pmod(F.shiftright(mark, 7), F.lit(size)).alias("bucket")]
    if strata:
        groups.append(F.col(strata).alias("stratum"))
    picks = [r["pick"] for r in rows.groupBy(*groups).agg(F.min(mark).alias("pick")).collect()]
    return rows.filter(mark.isin(picks)) if picks else rows.limit(0)


def prefiltered(rows: DataFrame, rows_hash: Column, wanted: DataFrame, wanted_hash: Column, bits: int = 20) -> DataFrame:
    """``rows`` without most of those whose hash is not in ``wanted``.

    Only the low ``bits`` bits of the wanted hashes are broadcast, so at most
    2^``bits`` numbers, whatever the size of ``wanted``. An exact join on the
    full key has to follow; it then shuffles only what is left.
    """
    mask = F.lit((1 << bits) - 1).cast("long")
    name = unused(rows, "_low")
    low = wanted.select(wanted_hash.bitwiseAND(mask).alias(name)).distinct()
    return rows.join(F.broadcast(low), rows_hash.bitwiseAND(mask) == F.col(name), "left_semi")
