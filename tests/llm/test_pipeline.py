"""The corpus pipeline over a small folder, including its table of odd rows."""

import os

import pytest


def test_stages_keep_their_promises(spark, small_dir):
    import corpus_pipeline

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.saved(stage(spark, docs, small_dir), name)
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        assert name == "piece_ids" or kept.columns == columns
        docs = kept
    assert docs.filter("n_pieces = 0").isEmpty()


def test_search_for_copies_moves_texts_once(spark):
    import corpus_pipeline

    # made-up texts: one row comes twice, one is a copy under another id, two have no id
    other = "a small boat crossed the wide river before the storm came"
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert sorted(map(tuple, kept.collect()), key=repr) == [(1, rows[0][1]), (None, other)]
        # one for the texts, one for the ids to keep
        initial = kept._jdf.queryExecution().executedPlan().initialPlan().toString()
        assert initial.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
