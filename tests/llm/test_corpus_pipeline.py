"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "A plain text.", None), (2, "Noch ein Text.", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.identify_language(spark, docs, "").collect()) == rows[:2]


def test_one_of_each_repeated_row_stays(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "One two three four five six"), (None, "seven eight"), (None, "seven eight"), (None, "nine")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} == {rows[0], rows[3], rows[5]}


CLASHING = ["score", "lang_pred", "text_key", "quoting_id", "readings", "mixed_id", "reading", "a.b"]
PASSAGE = "which of these seven rivers runs north through the old town before it turns"


def test_all_stages_keep_other_columns(spark, tmp_path):
    plain = "the {0} of {1} and {2} was in the house with {3} on a long day of {4}"
    rows = [(k, plain.format(*(f"w{k}x{j}" for j in range(5))), "en", "ab"[k % 2]) for k in range(40)]
    rows += [(100, rows[7][1], "en", "a"), (101, f"So {PASSAGE} again", "en", "b"), (102, "", "en", "a"), (103, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *(F.concat_ws(" ", F.lit(c), "doc_id").alias(c) for c in CLASHING))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "shard"]
    kept = found.collect()
    assert all(r[c] == f"{c} {r.doc_id}" for r in kept for c in CLASHING)
    assert 0 < len({r.doc_id for r in kept}) and {r.doc_id for r in kept} <= set(range(40)) and all(0 <= r.shard < 24 for r in kept)


def test_texts_that_quote_the_benchmark_go(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"So {PASSAGE}."), (2, "which of these seven rivers runs dry"), (3, None), (None, PASSAGE)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path)).collect()} == {2, 3}


def test_mix_repeats_small_heavy_sources(spark):
    docs = spark.createDataFrame([(k, "one two three", source) for source, ids in (("a", range(10)), ("b", range(100, 190))) for k in ids], "doc_id long, text string, source string")
    counts = {r.source: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()}
    assert counts == {"a": 30, "b": 70}
