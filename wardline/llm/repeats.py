"""Remove passages that repeat earlier text, within and across documents.

A passage is ``window`` consecutive words.  Every word covered by a passage that
also starts earlier (in a smaller doc_id, or earlier in the same document) is
removed, so the first copy of everything stays.

Sending every passage of the corpus through a shuffle would cost several times
the corpus.  Recompression finds the few that can repeat:

1. Each text is a string of word symbols.  A few rounds pair neighbouring symbols
   into new ones.  A symbol's name is a hash of what it stands for and its side in
   a pair is one bit of that name, so all tasks name and pair alike without
   talking to each other.  Equal passages therefore get the same interior symbols;
   only symbols near a passage's ends can differ.  Equal neighbours (runs) have
   the same side and stay unpaired; all places within a run bear one name.
2. Every edge between two top-level symbols is named by the words around it.
   The lengths are chosen so that each passage holds at least one edge which all
   its copies share.  Names found twice in the corpus reveal where passages repeat.
3. Only passages around shared edges are hashed and compared in full, and all but
   the first copy are removed.

Documents are dealt into groups by a hash of doc_id.  Names travel as sorted
arrays, once for each group however often they occur in it, so a passage that a
third of all documents share loads no task more than others.  The answers come
back as bits and positions of the group's own arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import EXACT, Words, mix, split_words, whole_windows, window_hashes
from wardline.sources.tables import read_table

GROUP_BYTES = 8 << 20
_NO_ID = np.iinfo(np.int64).max

# A bucket holds the names of one range of hashes, from all groups of documents.
_NAMES = "bucket int, part long, names binary"
_SHARED = "part long, bucket int, shared binary"
_PASSAGES = "bucket int, part long, names binary, docs binary, places binary, repeated binary"
_LATER = "part long, places binary"


def _rounds(window: int) -> int:
    """Rounds of pairing after which a passage surely still has a common symbol."""
    return (window + 1).bit_length() - 2


def _in_order(docs: pa.Table) -> pa.Table:
    """A group's documents by doc_id, nulls last; rows that repeat an id by text."""
    ids = docs.column("doc_id")
    keys = [("doc_id", "ascending")]
    if pc.count_distinct(ids, mode="all").as_py() < len(ids):
        keys.append(("text", "ascending"))
    return docs.take(pc.sort_indices(docs, sort_keys=keys)).combine_chunks()


def symbol_edges(words: Words, rounds: int) -> np.ndarray:
    """Positions of the words that start a symbol after ``rounds`` rounds of pairing."""
    names, at = words.hash, np.arange(len(words.hash))
    closes = np.zeros(len(names) + 1, dtype=bool)  # the last symbol of a text
    closes[words.first[1:][words.first[1:] > words.first[:-1]] - 1] = True
    closes = closes[:-1]
    for turn in range(rounds):
        right = (names >> np.uint64(11 + turn)) & np.uint64(1) == 1
        pair = np.zeros(len(names), dtype=bool)
        pair[:-1] = ~right[:-1] & right[1:] & ~closes[:-1]
        second = np.zeros(len(names), dtype=bool)
        second[1:] = pair[:-1]
        joined = np.flatnonzero(pair)
        names = names.copy()
        names[joined] = mix(names[joined] * np.uint64(3) + names[joined + 1])
        closes = closes.copy()
        closes[joined] = closes[joined + 1]
        names, at, closes = names[~second], at[~second], closes[~second]
    return at


def _edge_names(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Edges with enough words around them: position, name, and words on either side."""
    rounds = _rounds(window)
    side = (window - (1 << rounds)) // 2
    total = len(words.hash)
    around = window_hashes(words.hash, 2 * side)
    edges = symbol_edges(words, rounds) - side
    edges = edges[(edges >= 0) & (edges < len(around))]
    edges = edges[whole_windows(words.first, total, 2 * side)[edges]]
    return edges + side, around[edges], side


def _cut_buckets(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a sorted array of names falls into, and where each starts, then the array's end."""
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(names)])
    return bucket[starts].astype(np.int64), np.r_[starts, len(names)]


def _part(key: tuple) -> int:
    return key[0].as_py()


def _blobs(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=kind) for chunk in table.column(column).chunks for x in chunk]


def _name_edges(window: int, buckets: int):
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        _, names, _ = _edge_names(split_words(docs.column("text"), EXACT), window)
        names = np.unique(names)
        full, bounds = _cut_buckets(names, buckets)
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "part": pa.array(np.full(len(full), _part(key)), pa.int64()),
            "names": pa.array([names[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
        })
    return run


def _find_shared(key: tuple, rows: pa.Table) -> pa.Table:
    """For each group's names of one bucket, a bit that says whether another group has the name."""
    lists = _blobs(rows, "names", np.uint64)
    names = np.concatenate(lists)
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    twice = np.zeros(len(names), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    return pa.table({
        "part": rows.column("part"), "bucket": rows.column("bucket"),
        "shared": pa.array([np.packbits(x).tobytes() for x in np.split(twice, cuts)], pa.binary()),
    })


def _name_passages(window: int, buckets: int):
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _in_order(docs)
        words = split_words(docs.column("text"), EXACT)
        edges, names, side = _edge_names(words, window)
        distinct, which, count = np.unique(names, return_inverse=True, return_counts=True)
        shared = count > 1
        full, bounds = _cut_buckets(distinct, buckets)
        answered = np.searchsorted(full, answers.column("bucket").to_numpy())
        for low, high, bits in zip(bounds[answered], bounds[answered + 1], _blobs(answers, "shared", np.uint8), strict=True):
            shared[low:high] |= np.unpackbits(bits, count=high - low).astype(bool)
        edges = edges[shared[which]]
        total = len(words.hash)
        whole = whole_windows(words.first, total, window)
        near = np.zeros(total + 1, dtype=np.int32)  # passages that hold a shared edge and the words around it
        np.add.at(near, np.maximum(edges + side - window, 0), 1)
        np.add.at(near, edges - side + 1, -1)
        places = np.flatnonzero((np.cumsum(near)[: len(whole)] > 0) & whole)
        passages = window_hashes(words.hash, window)[places]
        distinct, first = np.unique(passages, return_index=True)
        again = np.ones(len(places), dtype=bool)
        again[first] = False
        ids = docs.column("doc_id").combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        places = places.astype(np.int32)
        owner = ids[np.searchsorted(words.first, places[first], side="right") - 1]
        full, bounds = _cut_buckets(distinct, buckets)
        cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "part": pa.array(np.full(len(full), _part(key)), pa.int64()),
            "names": cut(distinct), "docs": cut(owner), "places": cut(places[first]),
            # Repeats within the group need no answer; they travel with one of its rows.
            "repeated": pa.array([places[again].tobytes() if k == 0 else b"" for k in range(len(full))], pa.binary()),
        })
    return run


def _find_later(key: tuple, rows: pa.Table) -> pa.Table:
    """For each group's passages of one bucket, the places of those that an earlier document holds."""
    lists = _blobs(rows, "names", np.uint64)
    names, docs = np.concatenate(lists), np.concatenate(_blobs(rows, "docs", np.int64))
    order = np.argsort(names)
    ordered = names[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    earliest = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.r_[starts, len(names)]))
    later = np.zeros(len(names), dtype=bool)
    later[order] = docs[order] > earliest
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    found = zip(_blobs(rows, "places", np.int32), np.split(later, cuts), _blobs(rows, "repeated", np.int32), strict=True)
    return pa.table({
        "part": rows.column("part"),
        "places": pa.array([np.concatenate([places[x], repeated]).tobytes() for places, x, repeated in found], pa.binary()),
    })


def _remove(window: int):
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _in_order(docs)
        words = split_words(docs.column("text"), EXACT)
        covered = np.zeros(len(words.hash) + 1, dtype=np.int32)
        for places in _blobs(answers, "places", np.int32):
            np.add.at(covered, places, 1)
            np.add.at(covered, places + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        removed = np.r_[0, np.cumsum(gone)]
        removed = removed[words.first[1:]] - removed[words.first[:-1]]
        return pa.table({
            "doc_id": docs.column("doc_id"),
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": kept_texts(words, ~gone),
        })
    return run


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end = words.start[keep], words.end[keep]
    owner = np.searchsorted(words.first, np.flatnonzero(keep), side="right") - 1
    follows = np.r_[owner[1:] == owner[:-1], False] if len(owner) else np.zeros(0, dtype=bool)
    size = end - start + follows
    offsets = np.r_[0, np.cumsum(size)]
    data = np.append(words.data, np.uint8(0x20))
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)] if len(start) else data[:0]
    taken[offsets[1:][follows] - 1] = 0x20
    rows = offsets[np.searchsorted(owner, np.arange(len(words.first)))].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(rows), pa.py_buffer(taken)).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop all words of passages of ``window`` words that also start earlier in the corpus.

    Returns doc_id, n_words, n_removed and kept_text (the remaining words joined
    by one space) for each row of ``docs``; other columns are ignored.  A null text
    has no words.  Rows with a null doc_id count as the last documents, and rows
    that repeat a doc_id as one after the other, ordered by text.  An empty table
    gives an empty result.  ``window`` must be at least 4.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = buckets = size // GROUP_BYTES + 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    by_part = lambda df: df.groupBy("part")
    names = by_part(dealt).applyInArrow(_name_edges(window, buckets), _NAMES)
    shared = names.groupBy("bucket").applyInArrow(_find_shared, _SHARED)
    passages = by_part(dealt).cogroup(by_part(shared)).applyInArrow(_name_passages(window, buckets), _PASSAGES)
    later = passages.groupBy("bucket").applyInArrow(_find_later, _LATER)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_part(dealt).cogroup(by_part(later)).applyInArrow(
        _remove(window), f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept of each document once passages of 20 words are unique, with a digest of the kept text."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
