"""Near-duplicate documents by b-bit MinHash.

A document is the set of its 4-word shingles.  Two documents are linked when their
sets have a Jaccard similarity of 0.8 or more, and a class is everything that
links connect.

1. One pass over the texts keeps, for each document, the size and a 128-bit
   fingerprint of its set, the smallest values of 128 hash functions cut into 25
   bands of five, and the two lowest bits of all 128 minima, packed into four longs.
2. Documents with equal sets form one class at once; the smallest doc_id stands for them.
3. Documents that agree on a band are candidates.  In each band's bucket all
   members are compared with one of them.  The share of equal two-bit values,
   corrected for the quarter that agrees by chance, estimates the similarity by
   counting bits, and pairs that come near the threshold are confirmed on their full sets.
4. Where a bucket still holds more than one class, its members outside the class
   of that first one are a query set: each is compared with all members of other
   classes in the same way.  Both sides are cut into blocks of bounded size, and every
   two blocks meet in a task.  One link to a class is
   enough.  So no link is lost, and no table of pairs within a bucket is made.

At similarity 0.8, two documents miss each other in all 25 bands once in 20,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.graph import connected_components
from wardline.llm.words import FOLDED, Words, blocks, mix, split_words, whole_windows, window_hashes
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

FUNCTIONS, BANDS, BAND_ROWS, BITS = 128, 25, 5, 2
_PARTS = FUNCTIONS * BITS // 64
# A block holds so many shingles at most, save for one long text; each row counts as ROW_SHINGLES more.
ROW_SHINGLES, BLOCK_SHINGLES, TASK_SHINGLES = 1 << 11, 1 << 19, 1 << 23
_LANES = 0x5555555555555555  # the lower bit of each two-bit value
_SEEDS = mix(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_XOR = _SEEDS[:FUNCTIONS].astype(np.uint32)
_TIMES = _SEEDS[FUNCTIONS:].astype(np.uint32) | np.uint32(1)

_SIGNATURE = "n_shingles long, set_a long, set_b long, bands array<long>, " + ", ".join(f"bits{k} long" for k in range(_PARTS))


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin.

    A text of fewer words than ``width`` has its whole word sequence as its one shingle.
    """
    total, count = len(words.hash), np.diff(words.first)
    shingles = window_hashes(words.hash, width)
    whole = whole_windows(words.first, total, width)
    shingles = shingles[whole]
    size = np.maximum(count - width + 1, 0)
    start = np.r_[0, np.cumsum(size)]
    for low, high in zip(start[:-1], start[1:], strict=True):
        shingles[low:high].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[start[:-1][size > 0]] = True
    before = np.r_[0, np.cumsum(new)]
    shingles, size = shingles[new], before[start[1:]] - before[start[:-1]]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        own = np.array([window_hashes(words.hash[words.first[k]: words.first[k + 1]], int(count[k]))[0] for k in short], dtype=np.uint64)
        shingles = np.insert(shingles, np.r_[0, np.cumsum(size)][short], mix(own + count[short].astype(np.uint64)))
        size[short] = 1
    return shingles, np.r_[0, np.cumsum(size)]


def _minima(shingles: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over each non-empty set."""
    low = mix(shingles).astype(np.uint32)
    found = np.empty((FUNCTIONS, len(start)), dtype=np.uint32)
    for k in range(FUNCTIONS):
        found[k] = np.minimum.reduceat((low ^ _XOR[k]) * _TIMES[k], start)
    return found


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                shingles, start = shingle_sets(split_words(rows.column("text"), FOLDED), width)
                size = np.diff(start)
                full = np.flatnonzero(size)
                sums = np.zeros((2 + BANDS + _PARTS, len(size)), dtype=np.uint64)
                if len(full):
                    begin = start[:-1][full]
                    sums[0, full] = np.add.reduceat(mix(shingles + np.uint64(1)), begin)
                    sums[1, full] = np.add.reduceat(mix(shingles * np.uint64(5)), begin)
                    least = _minima(shingles, begin).astype(np.uint64)
                    for band in range(BANDS):
                        key = np.full(len(full), band + 1, dtype=np.uint64)
                        for value in least[band * BAND_ROWS: (band + 1) * BAND_ROWS]:
                            key = mix(key * np.uint64(3) + value)
                        sums[2 + band, full] = key
                    for k in range(FUNCTIONS):
                        place = np.uint64(k * BITS % 64)
                        sums[2 + BANDS + k * BITS // 64, full] |= (least[k] & np.uint64(3)) << place
                sums = sums.view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(sums[2: 2 + BANDS].T.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(sums[0]), pa.array(sums[1]), bands, *map(pa.array, sums[2 + BANDS:])],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", *(f"bits{k}" for k in range(_PARTS))])
    return run


def _pack_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                shingles, start = shingle_sets(split_words(rows.column("text"), FOLDED), width)
                packed = pa.array([shingles[a:b].tobytes() for a, b in zip(start[:-1], start[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), packed], names=["doc_id", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for k, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[k] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(linked)), batch.column("b").filter(pa.array(linked))], names=["a", "b"])
    return run


def _most_unequal(percent: int) -> float:
    """Two-bit values that may differ at the threshold, with four standard errors to spare."""
    by_chance = 0.5 ** BITS
    agree = by_chance + (1 - by_chance) * percent / 100
    return FUNCTIONS * (1 - agree) + 4 * (FUNCTIONS * agree * (1 - agree)) ** 0.5


def _search_blocks(percent: int):
    """Link each asking document to the classes that hold a similar one in its block."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        band, block, asks, head, size = (column(x) for x in ("band", "block", "asks", "in_head", "n_shingles"))
        number = rows.column("class").combine_chunks().dictionary_encode()
        number = (number.chunk(0) if isinstance(number, pa.ChunkedArray) else number).indices.to_numpy()
        node = column("node")
        bits = np.stack([column(f"bits{k}") for k in range(_PARTS)], axis=1).view(np.uint64)
        bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in rows.column("shingles").chunks for x in chunk]
        order = np.lexsort((asks, block, band))
        cuts = np.flatnonzero(np.r_[True, (band[order][1:] != band[order][:-1]) | (block[order][1:] != block[order][:-1]), True])
        links = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            group = order[low:high]
            members = group[~asks[group]]
            for one in group[asks[group]]:
                near = members[(number[members] != number[one]) & (head[members] | (node[members] > node[one]))]
                small, large = np.minimum(size[near], size[one]), np.maximum(size[near], size[one])
                near = near[100 * small >= percent * large]
                odd = bits[near] ^ bits[one]
                near = near[np.bitwise_count((odd | odd >> np.uint64(1)) & np.uint64(_LANES)).sum(axis=1) <= _most_unequal(percent)]
                # Documents that share several bands meet in the first of them only.
                near = near[bands[one][(bands[near] == bands[one]).argmax(axis=1)] == band[one]]
                if len(near):
                    own, start = sets[one], np.r_[0, np.cumsum(size[near])]
                    theirs = np.concatenate([sets[k] for k in near])
                    shared = np.add.reduceat(own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs, start[:-1], dtype=np.int64)
                    near = near[100 * shared >= percent * (size[near] + len(own) - shared)]
                    links += [(one, near[k]) for k in np.unique(number[near], return_index=True)[1]]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": rows.column("node").take(pa.array(a)), "b": rows.column("node").take(pa.array(b))})
    return run


def _pair_blocks(placed: DataFrame) -> DataFrame:
    """Cut the members and the asking rows of each bucket into blocks; ``block`` numbers the pairs of two.

    ``placed`` has band, node, class, in_head and n_shingles.  Rows outside the head's
    class ask.  ``task`` deals the pairs to tasks of bounded size.
    """
    weight = F.col("n_shingles") + ROW_SHINGLES
    sums = placed.groupBy("band").agg(F.sum(weight).alias("all"), F.sum(F.when(~F.col("in_head"), weight)).alias("ask"))
    sums = sums.withColumn("blocks", F.ceil(F.col("all") / BLOCK_SHINGLES)).withColumn("ask_blocks", F.ceil(F.col("ask") / BLOCK_SHINGLES)).checkpoint()
    total = sums.agg(F.sum(F.col("all") * F.col("ask_blocks") + F.col("ask") * F.col("blocks"))).first()[0] or 0
    rows = placed.join(sums, "band")
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("node"), count)
    columns = ["band", "node", "class", "in_head", "blocks"]
    members = rows.select(*columns, F.lit(False).alias("asks"), own("blocks").alias("at"), each("ask_blocks").alias("ask_at"))
    asking = rows.filter("not in_head").select(*columns, F.lit(True).alias("asks"), each("blocks").alias("at"), own("ask_blocks").alias("ask_at"))
    pairs = members.union(asking).withColumn("block", F.col("ask_at") * F.col("blocks") + F.col("at")).drop("blocks", "at", "ask_at")
    return pairs.withColumn("task", F.pmod(F.xxhash64("band", "block"), F.lit(int(total) // TASK_SHINGLES + 1)))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes allow the similarity and the packed bits estimate it within four standard errors."""
    differ = []
    for k in range(_PARTS):
        odd = F.col(f"{x}.bits{k}").bitwiseXOR(F.col(f"{y}.bits{k}"))
        differ.append(F.bit_count(odd.bitwiseOR(F.shiftrightunsigned(odd, 1)).bitwiseAND(F.lit(_LANES))))
    smaller, larger = (f(f"{x}.n_shingles", f"{y}.n_shingles") for f in (F.least, F.greatest))
    return (100 * smaller >= percent * larger) & (sum(differ[1:], differ[0]) <= F.lit(_most_unequal(percent)))


def near_duplicate_classes(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles are ``percent`` % similar or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach, for each row of ``docs``; other columns are ignored.  Words are separated
    by ASCII whitespace and A-Z count as a-z.  Null and empty texts, and rows with a
    null doc_id, are linked with nothing.  Rows that repeat a doc_id all get the
    smallest component among them.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(_sign(width), f"doc_id {kind}, {_SIGNATURE}").checkpoint()
    full = signed.filter("n_shingles > 0 and doc_id is not null")

    # One document stands for all with the same set.
    own = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = full.join(own, (full.doc_id == own.node) & (full.set_a == own.set_a) & (full.set_b == own.set_b)).select("node", "n_shingles", "bands", *(f"bits{k}" for k in range(_PARTS)))
    nodes = nodes.dropDuplicates(["node", "n_shingles", "bits0"])

    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head < last").select("band", "head")
    members = members.join(buckets, "band").checkpoint()
    candidates = members.select("node").distinct()
    facts = nodes.drop("bands").join(candidates, "node").checkpoint()
    sets = texts.join(candidates, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(_pack_sets(width), f"doc_id {kind}, shingles binary").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        x, y = sets.toDF("a", "x"), sets.toDF("b", "y")
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_confirm(percent), f"a {kind}, b {kind}").checkpoint()

    facts_a, facts_b = facts.alias("p"), facts.alias("q")
    heads = members.filter("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    heads = heads.join(facts_a, F.col("a") == F.col("p.node")).join(facts_b, F.col("b") == F.col("q.node")).filter(_may_link("p", "q", percent))
    classes = connected_components(confirmed(heads.select("a", "b")))

    # Buckets that still hold several classes: compare what is outside the head's class with the rest.
    of = lambda name: classes.select(F.col("node").alias(name), F.col("component").alias(f"{name}_class"))
    placed = members.join(of("node"), "node", "left").join(of("head"), "head", "left").select(
        "band", "node", F.coalesce("node_class", "node").alias("class"), F.coalesce("head_class", "head").alias("head_class"))
    open_bands = placed.filter("class != head_class").select("band").distinct()
    placed = placed.join(open_bands, "band").join(facts.select("node", "n_shingles"), "node").withColumn("in_head", F.col("class") == F.col("head_class")).checkpoint()
    profiles = facts.join(nodes.select("node", "bands"), "node").join(sets.toDF("node", "shingles"), "node")
    compared = _pair_blocks(placed).join(profiles, "node")
    further = compared.groupBy("task").applyInArrow(_search_blocks(percent), f"a {kind}, b {kind}").checkpoint()
    classes = connected_components(classes.toDF("a", "b").union(further))

    reached = own.join(classes, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("reached"))
    found = signed.join(reached, ["set_a", "set_b"], "left")
    reaches = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("reached")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", reaches.alias("component_id"))


def near_duplicate_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, keeping the smallest doc_id of each class."""
    found = near_duplicate_classes(read_table(spark, folder, "documents"), width=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
