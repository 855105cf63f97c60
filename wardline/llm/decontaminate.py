"""Find benchmark items that training documents quote.

A document is contaminated where it holds ``window`` consecutive words of an item,
or all words of a shorter item.  This is a set join with full containment, so one
element of each item window is enough to find candidates:

1. Item windows are seen as runs of three-word shingles.  One pass over the corpus
   counts how often the items' shingles occur in it, which orders them by rarity.
2. Each window's rarest shingle is its prefix.  A second pass looks up only prefixes.
   Where a document holds one, the shingle's place in the window says where the
   window would start; it must fit into the document, and then all its words are compared.

Items are taken in blocks of bounded size, and each block's index is sent to all
tasks, so no text is shuffled and a large benchmark needs more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import ALPHANUMERIC, Words, blocks, split_words, window_hashes
from wardline.sources.tables import read_table

BLOCK_ITEM_BYTES = 8 << 20
SHINGLE = 3
_FILTER_BITS = 22


class _Keys:
    """Membership of hashes in a sorted set; a bit table rejects nearly all others at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the members in ``hashes`` and their numbers in the set."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        number = np.minimum(np.searchsorted(self.keys, hashes[at]), max(0, len(self.keys) - 1))
        hit = self.keys[number] == hashes[at] if len(self.keys) else np.zeros(0, dtype=bool)
        return at[hit], number[hit]


class _Windows(NamedTuple):
    """All windows of a block of items."""

    item: np.ndarray  # row of the item
    start: np.ndarray  # first word, in the block's words
    size: np.ndarray


def _item_windows(words: Words, window: int) -> _Windows:
    count = np.diff(words.first)
    each = np.where(count > 0, np.maximum(count - window, 0) + 1, 0)
    item = np.repeat(np.arange(len(count)), each)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(each) - each, each)
    return _Windows(item, words.first[:-1][item] + offset, np.minimum(count, window)[item])


def _width(size: np.ndarray) -> np.ndarray:
    """Words in the shingles of a window: three, or all of a shorter one."""
    return np.minimum(size, SHINGLE)


def _count_shingles(keys: dict[int, _Keys]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {width: np.zeros(len(known.keys), dtype=np.int64) for width, known in keys.items()}
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), ALPHANUMERIC)
                for width, known in keys.items():
                    counts[width] += np.bincount(known.find(window_hashes(words.hash, width))[1], minlength=len(known.keys))
        for width, found in counts.items():
            full = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(full), width), pa.int32()), pa.array(full, pa.int64()), pa.array(found[full])], names=["width", "number", "n"])
    return run


class _Index(NamedTuple):
    """Prefix shingles of one width and the windows that each leads to."""

    keys: _Keys
    begin: np.ndarray  # of each prefix's entries
    window: np.ndarray
    offset: np.ndarray  # of the prefix within the window


def _index_prefixes(words: Words, windows: _Windows, keys: dict[int, _Keys], counts: dict[int, np.ndarray]) -> dict[int, _Index]:
    """Choose the rarest shingle of every window."""
    found = {}
    for width, known in keys.items():
        own = np.flatnonzero(_width(windows.size) == width)
        number = np.searchsorted(known.keys, window_hashes(words.hash, width))
        rarity = np.append(counts[width], 0)[number] * np.int64(len(known.keys) + 1) + number  # ties: by hash
        best, offset = np.full(len(own), np.iinfo(np.int64).max), np.zeros(len(own), dtype=np.int64)
        for k in range(int((windows.size[own] - width).max(initial=0)) + 1):
            inside = k + width <= windows.size[own]
            here = np.where(inside, rarity[np.minimum(windows.start[own] + k, len(rarity) - 1)], best)
            offset[here < best] = k
            best = np.minimum(best, here)
        prefix = number[windows.start[own] + offset]
        order = np.argsort(prefix, kind="stable")
        chosen, begin = np.unique(prefix[order], return_index=True)
        found[width] = _Index(_Keys(known.keys[chosen]), np.r_[begin, len(own)], own[order], offset[order])
    return found


def _find_windows(items: pa.Array, item_hash: np.ndarray, windows: _Windows, index: dict[int, _Index]):
    kind = items.type

    def occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur and the document words at which they start."""
        found = []
        for width, part in index.items():
            at, number = part.keys.find(window_hashes(words.hash, width))
            each = part.begin[number + 1] - part.begin[number]
            entry = np.repeat(part.begin[number] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            window, start = part.window[entry], np.repeat(at, each) - part.offset[entry]
            doc = np.searchsorted(words.first, np.repeat(at, each), side="right") - 1
            fits = (start >= words.first[doc]) & (start + windows.size[window] <= words.first[doc + 1])
            window, start = window[fits], start[fits]
            for k in range(int(windows.size[window].max(initial=0))):
                inside = np.minimum(k, windows.size[window] - 1)
                equal = words.hash[start + inside] == item_hash[windows.start[window] + inside]
                window, start = window[equal], start[equal]
            found.append((window, start))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), ALPHANUMERIC)
                window, start = occurrences(words)
                doc = np.searchsorted(words.first, start, side="right") - 1
                item, stop = windows.item[window], start + windows.size[window]
                order = np.lexsort((start, item, doc))
                doc, item, start, stop = doc[order], item[order], start[order], stop[order]
                # Overlapping windows of one item in one document make one span.
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > stop[:-1])
                begins = np.flatnonzero(new)
                ends = np.r_[begins[1:], len(doc)] - 1 if len(begins) else begins
                doc, item, start, stop = doc[begins], item[begins], start[begins], stop[ends]
                spans = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[doc], pa.int64()), pa.array(stop - words.first[doc], pa.int64()), items.take(pa.array(item, pa.int64())).cast(kind)],
                    names=["start", "stop", "item_id"])
                offsets = pa.array(np.searchsorted(doc, np.arange(rows.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(offsets, spans)],
                    names=["doc_id", "text_key", "n_words", "spans"])
    return run


def find_quoted_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) that quote ``items`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    Returns doc_id, text_key (xxhash64 of the text), n_words and spans, an array of
    (start, stop, item_id) with word positions, empty for a clean document.  Rows of ``docs`` that repeat both id and
    text give one row.  Null and empty texts have no words: as documents they are
    clean, as items they are found nowhere.  Repeated items are reported once for
    each item_id.  An empty ``docs`` gives an empty result.  Other columns are ignored.
    """
    id_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = items.select("item_id", "text")
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_ITEM_BYTES + 1
    found = []
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        words = split_words(rows.column("text"), ALPHANUMERIC)
        windows = _item_windows(words, window)
        keys = {}
        for width in range(1, SHINGLE + 1):
            own = windows.item[_width(windows.size) == width]
            if len(own):
                inside = np.zeros(len(words.hash), dtype=bool)
                for item in np.unique(own):
                    inside[words.first[item]: words.first[item + 1] - width + 1] = True
                keys[width] = _Keys(window_hashes(words.hash, width)[inside[: len(words.hash) - width + 1]])
        keys = keys or {SHINGLE: _Keys(np.zeros(0, dtype=np.uint64))}
        counted = texts.select("text").mapInArrow(_count_shingles(keys), "width int, number long, n long").groupBy("width", "number").agg(F.sum("n").alias("n")).toArrow()
        counts = {width: np.zeros(len(known.keys), dtype=np.int64) for width, known in keys.items()}
        for width, known in counts.items():
            own = counted.filter(pc.equal(counted.column("width"), width))
            known[own.column("number").to_numpy()] = own.column("n").to_numpy()
        index = _index_prefixes(words, windows, keys, counts)
        ids = rows.column("item_id").combine_chunks()
        ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
        found.append(texts.mapInArrow(
            _find_windows(ids, words.hash, windows, index),
            f"doc_id {id_kind}, text_key long, n_words long, spans array<struct<start: long, stop: long, item_id: {item_kind}>>"))
    spans = reduce(DataFrame.union, found).groupBy("doc_id", "text_key").agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"))
    return spans.select("doc_id", "text_key", "n_words", F.array_sort(F.array_distinct("spans")).alias("spans"))


def covered_words(spans: str) -> Column:
    """Number of words inside any of the sorted spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen.reach, span.stop).alias("reach"),
            (seen.n + F.greatest(F.lit(0).cast("long"), span.stop - F.greatest(span.start, seen.reach))).alias("n")),
        lambda seen: seen.n)


def quoted_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contaminated words and a digest of the quoted items for every document."""
    found = find_quoted_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda x: x.item_id.cast("string"))))
    found = found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
