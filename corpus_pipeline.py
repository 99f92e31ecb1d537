"""From raw documents to piece ids for training.

Every stage takes (spark, docs, source_dir) and works on what the stage before it
kept. All but the last return the columns of ``documents``. :func:`run` writes each
stage's result to the shared folder and reads it back, so a lost executor or a
failed stage does not repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.llm import contamination, language, pieces, privacy, simhash
from rsvpcast.llm.common import fold, read_table, saved, unused


def keep_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a known language; texts without any letter go."""
    model = language.fit_language_model(docs.filter(fold("doc_id", 3) != 1))
    found = language.identify_language(docs, model, into="_language")
    return found.filter(F.col("_language.lang") != language.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows go too.

    Rows without an id stay unless they are near duplicates of one that has one.
    """
    groups = simhash.near_duplicates(docs)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    kept = saved(kept, "kept-documents")
    # Ids as plain values, so that one deal of the texts by id serves the join and the search for repeated rows.
    names = [unused(docs, "_id"), unused(docs, "_unnamed"), unused(docs, "_text")]

    def plain(key: str) -> list[Column]:
        return [F.coalesce(F.col(key), F.lit(0).cast(docs.schema["doc_id"].dataType)).alias(names[0]), F.col(key).isNull().alias(names[1])]

    rows = docs.select("*", *plain("doc_id"), F.xxhash64("text").alias(names[2])).join(kept.select(*plain("_kept")), names[:2], "left_semi")
    return rows.dropDuplicates(names).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.without_benchmark_passages(docs, read_table(spark, source_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data and what reveals it replaced in the text."""
    clean = privacy.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document."""
    coded = pieces.encode_pieces(docs, pieces.model_file())
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("language_id", keep_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", remove_personal_data),
    ("piece_ids", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stages applied to the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name)
    return docs
