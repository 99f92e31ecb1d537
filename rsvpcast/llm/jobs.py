"""The text operators applied to whole tables, with production settings.

Every job has the signature ``job(spark, source_dir)`` and reads the Parquet
tables ``documents``, ``labels``, ``benchmark`` and ``conversations`` of that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpcast.llm import contamination, language, likelihood, pieces, privacy, repeats, resampling, simhash, tokens, toxicity
from rsvpcast.llm.common import fold, read_table


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit_language_model(docs.filter(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, source_dir, "labels").filter(~held_out).filter("toxic is not null")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity_model(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the items."""
    found = contamination.find_benchmark_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.col("items").alias("item_ids"), "overlap")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts, positions and a digest of them."""
    found = privacy.find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal", lambda s: s["kind"] < privacy.KINDS.index("term"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == privacy.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in privacy.KINDS[:-1]]
    return found.select("doc_id", "personal").select(
        "doc_id", *counts, F.sha2(privacy.span_list(base), 256).alias("base_sha256"), privacy.span_list(F.col("personal")).alias("spans"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding restores its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = pieces.model_file()
    coded = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, of each of its lines, and those that cross a line's end."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = tokens.count_section_tokens(docs, tokens.rank_file())
    return counted.select("doc_id", F.col("counts.tokens").alias("n_tokens"), F.col("counts.parts").alias("line_tokens"),
                          F.col("counts.crossing").alias("n_crossing"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine of ten folds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    scored = likelihood.score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "likelihood.*")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's bytes, those removed because an earlier document holds them, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = repeats.without_repeats(docs)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "repeats.n_removed", "repeats.n_spans",
                        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def document_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and the tenth drawn by it."""
    return resampling.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
