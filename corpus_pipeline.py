"""Prepare a text corpus for training, from raw documents to shards.

Each stage takes the documents that the one before it kept and decides about all of
them.  ``run`` writes each stage's result to the shared checkpoint folder and reads
it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.decontaminate import find_quoted_items
from wardline.llm.hash_tree import BASE_SHARDS, shard_documents, shard_tree
from wardline.llm.language import identify_languages, learn_languages
from wardline.llm.mixing import count_words, mix_documents
from wardline.llm.near_duplicates import near_duplicate_classes
from wardline.session import checkpoint_dir, join_path
from wardline.sources.tables import read_table


_USED = ("doc_id", "text", "lang", "source")


def _rename_extras(docs: DataFrame) -> DataFrame:
    """Rename the columns that no stage uses, so that none is taken for a column that a stage adds."""
    return docs.toDF(*(c if c in _USED else f"document_column_{k}" for k, c in enumerate(docs.columns)))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without text or letters go.

    Where no document has a ``lang`` to learn from, it stays as it is.
    """
    rows = _rename_extras(docs)
    found = identify_languages(rows, learn_languages(rows), rows.columns).filter(F.col("text").rlike(r"\p{L}"))
    lang = F.when(F.col("lang_pred") != "und", F.col("lang_pred")).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).select(rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class.

    Of rows that repeat both doc_id and text one stays.  Rows without a doc_id are
    compared with each other only, by their whole text.
    """
    copies = near_duplicate_classes(docs, width=5, percent=80).filter("doc_id != component_id").select("doc_id").distinct()
    rows = _rename_extras(docs)
    kept = rows.join(copies, "doc_id", "left_anti").select(rows.columns).dropDuplicates(["doc_id", "text"])
    return kept.toDF(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote ten or more consecutive words of a benchmark item."""
    quoting = find_quoted_items(docs, read_table(spark, folder, "benchmark")).filter(F.size("spans") > 0)
    quoting = quoting.select(F.col("doc_id").alias("quoting_id"), "text_key")
    same = F.col("doc_id").eqNullSafe(F.col("quoting_id")) & (F.xxhash64("text") == F.col("text_key"))
    return _rename_extras(docs).join(quoting, same, "left_anti").toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights.

    The document in which a source's budget ends is kept whole.  Rows that repeat a
    doc_id are read equally often.
    """
    readings = mix_documents(docs.select("doc_id", "source", count_words("text").alias("size")))
    readings = readings.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("readings").alias("readings")).filter("readings > 0")
    rows = _rename_extras(docs)
    mixed = rows.join(readings, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    mixed = mixed.withColumn("reading", F.explode(F.sequence(F.lit(1), F.col("readings").cast("int"))))
    return mixed.select(rows.columns).toDF(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document, in place of a column named shard if there is one."""
    return shard_documents(docs, shard_tree(BASE_SHARDS))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_texts", drop_benchmark_texts),
    ("mix_sources", mix_sources),
    ("assign_shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    place = join_path(checkpoint_dir(spark), f"corpus-{uuid4().hex}")
    for name, stage in STAGES:
        path = join_path(place, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
