"""Pack documents into token sequences of one length, by concatenating and cutting.

All documents are laid end to end and cut every ``length`` tokens, so only the last
sequence needs padding.  A first pass tokenizes the texts, stores the ids and notes
where each document starts within its partition.  Running totals over the partitions,
one row for each, then place every document in the whole, and a second pass over the
stored ids cuts them where a sequence ends.

The ids are stored rather than computed twice: lost tasks of the second pass read them
again, and what they read never moves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.words import blocks
from wardline.session import checkpoint_dir, join_path
from wardline.sources.tables import read_table

# How the vocabulary's texts are cut before pairs of bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks ``path`` lists; the id after the last rank marks the end of a text."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def _tokenize(path: str, end_id: int):
    """Tokenize a partition and count the tokens ahead of each document in it."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = _encoding(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in blocks(batch, "text"):
                texts = rows.column("text").fill_null("").to_pylist()
                ids = [encoding.encode_to_numpy(x, allowed_special="all").astype("<u4").tobytes() + end for x in texts]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ahead = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part), pa.int32()), pa.array(ahead), pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "ahead", "doc_tokens", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the tokens of all rows of ``docs`` (doc_id, text) into sequences of ``length``.

    ``tokenizer`` is the path of a byte-level tokenizer's ranks, which executors read too.
    ``end_id`` follows each document.  Returns one row for each piece of a document that
    lies in one sequence: doc_id, start (the document's tokens before it), size, ids
    (little-endian 32-bit numbers), doc_tokens, sequence_id from 0, and offset in that
    sequence.  Null and empty texts are an ``end_id`` alone.  Rows that repeat a doc_id, or
    have none, are documents of their own.  A string in a text that spells a special token
    counts as that token.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    place = join_path(checkpoint_dir(spark), f"packing-{uuid4().hex}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.select("doc_id", "text").mapInArrow(_tokenize(tokenizer, end_id), f"doc_id {kind}, part int, ahead long, doc_tokens long, ids binary")
    tokens.write.parquet(place)
    tokens = spark.read.parquet(place)
    # One row for each partition of the first pass, so one task can add them up.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("part_start"))
    placed = tokens.join(F.broadcast(parts), "part").withColumn("at", F.col("part_start") + F.col("ahead"))

    def piece(window):
        start = F.greatest(window * length - F.col("at"), F.lit(0))
        size = F.least((window + 1) * length - F.col("at"), F.col("doc_tokens")) - start
        ids = F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(start.alias("start"), size.alias("size"), ids.alias("ids"), window.alias("sequence_id"), (F.col("at") + start - window * length).alias("offset"))

    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    pieces = placed.select("doc_id", "doc_tokens", F.inline(F.transform(windows, piece)))
    return pieces.select("doc_id", "start", "size", "ids", "doc_tokens", "sequence_id", "offset")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The sequences that ``pieces`` make up, for training: sequence_id, size and ids, unpadded."""
    whole = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    # A sequence has one piece for each token at most.
    joined = F.aggregate(whole, F.lit(b""), lambda done, piece: F.concat(done, piece.ids))
    return pieces.groupBy("sequence_id").agg(F.sum("size").alias("size"), joined.alias("ids"))


def pack_documents_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids.

    Without a path, ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names is used.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", F.col("size").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
