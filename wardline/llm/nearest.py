"""Approximate nearest neighbours along shifted space-filling curves.

Each of several Hilbert curves runs through its own random, shifted projection of
all vectors, so vectors that are close in space are likely to be close on some
curve.  A curve is cut into stripes of equal size, and a query goes to the stripes that
its window reaches and is compared with the rows in its window.  Rows travel as one byte
for each component.  What is best by these codes in the windows of all curves is merged, and only
those few are fetched in full and ranked by their exact cosine.

Windows are as wide as a bounded sample needs to find its own nearest neighbours.  In the
whole table neighbours are closer than in a sample of it, so recall there is higher.
Directions that are nearly independent, the worst case of high-dimensional vectors, need
windows that are a share of all rows; clustered vectors need far less.

Equal vectors are searched as one.  Of their ids only the ``k + 1`` smallest can ever
be an answer, so a vector that a third of all rows share costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.words import mix
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

CURVES, PLANES, LEVELS = 64, 6, 10
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 500
STRIPE_ROWS = 8_000
SPARE = 3  # candidates kept for each answer, as codes only come near the exact cosine


class Curves(NamedTuple):
    """Projection, scale and shift of every curve, and sampled positions along each."""

    planes: np.ndarray  # curve, vector component, dimension of the curve
    scale: np.ndarray
    shift: np.ndarray
    sampled: np.ndarray  # sorted keys of the sample, by curve


def hilbert_keys(cells: np.ndarray, levels: int) -> np.ndarray:
    """Position along the Hilbert curve of integer cells (rows by dimensions) of ``levels`` bits each."""
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(levels - 1, 0, -1):  # undo the turns and mirrors of each sub-cube
        bit, below = 1 << level, (1 << level) - 1
        for k in range(len(axes)):
            upper = axes[k] & bit != 0
            swapped = np.where(upper, 0, (axes[0] ^ axes[k]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            axes[k] = axes[k] ^ swapped if k else axes[0]
    for k in range(1, len(axes)):  # Gray code across dimensions
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(cells), dtype=np.int64)
    for level in range(levels - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for level in range(levels - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def _keys(unit: np.ndarray, curves: Curves, curve: int) -> np.ndarray:
    spread = 1 / (1 + np.exp(-1.7 * (unit @ curves.planes[curve]) / curves.scale[curve]))
    cells = ((spread + curves.shift[curve]) / 2 * (1 << LEVELS)).astype(np.int64)
    return hilbert_keys(np.minimum(cells, (1 << LEVELS) - 1), LEVELS)


def fit_curves(sample: np.ndarray, curves: int, seed: int = 7) -> Curves:
    """Draw the projections and learn from sampled vectors where each curve is dense."""
    random = np.random.default_rng(seed)
    size = sample.shape[1]
    dimensions = min(PLANES, size)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    planes = np.stack([np.linalg.qr(random.normal(size=(size, size)))[0][:, :dimensions] for _ in range(curves)])
    scale = np.maximum((unit @ planes).std(axis=1), 1e-9)
    found = Curves(planes, scale, random.random((curves, dimensions)), np.zeros((curves, 0)))
    return found._replace(sampled=np.sort([_keys(unit, found, k) for k in range(curves)], axis=1))


def measure_reach(sample: np.ndarray, curves: Curves, k: int, recall: float) -> float:
    """Share of all rows to either side that finds ``recall`` of the ``k`` nearest within the sample."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    places = np.stack([np.searchsorted(curves.sampled[c], _keys(unit, curves, c)) for c in range(len(curves.planes))])
    k, gaps = min(k, len(unit) - 1), [np.zeros(1)]
    for query in range(min(SAMPLE_QUERIES, len(unit)) if k > 0 else 0):
        near = unit @ unit[query]
        near[query] = -2
        best = np.argpartition(-near, k - 1)[:k]
        gaps.append(np.abs(places[:, best] - places[:, [query]]).min(axis=0))
    return float(np.quantile(np.concatenate(gaps), recall)) / len(unit)


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _deal(curves: Curves, size: int, stripes: int, reach: float):
    """Send each vector's code to its stripe of every curve, and each query's to all stripes in reach.

    Rows between the same two sampled keys, or with the same key as some, are spread
    evenly over that part of the curve.  A window always includes all of the query's own part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch.column("embedding"), size)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = np.round(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
            names, wanted = batch.column("name").to_numpy(), np.flatnonzero(batch.column("wanted").to_numpy(zero_copy_only=False))
            for curve in range(len(curves.planes)):
                keys, sampled = _keys(unit, curves, curve), curves.sampled[curve]
                left, right = (np.searchsorted(sampled, keys, side=side) for side in ("left", "right"))
                left, right = left / (len(sampled) + 1), (right + 1) / (len(sampled) + 1)
                part = (mix(names.view(np.uint64) + np.uint64(curve)) >> np.uint64(11)) / 2.0 ** 53
                place = left + (right - left) * part
                since, upto = left[wanted] - reach, right[wanted] + reach
                stripe_of = lambda x: np.clip((x * stripes).astype(np.int64), 0, stripes - 1)
                first, each = stripe_of(since), stripe_of(upto) - stripe_of(since) + 1
                row = np.r_[np.arange(len(names)), np.repeat(wanted, each)]
                to = np.r_[stripe_of(place), np.repeat(first - (np.cumsum(each) - each), each) + np.arange(each.sum())]
                asks = np.arange(len(row)) >= len(names)
                window = np.stack([np.r_[place, np.repeat(since, each)], np.r_[place, np.repeat(upto, each)]], axis=1)
                order = np.lexsort((asks, to))
                row, to, asks, window = row[order], to[order], asks[order], window[order]
                cuts = np.flatnonzero(np.r_[True, (to[1:] != to[:-1]) | (asks[1:] != asks[:-1])])
                runs = list(zip(cuts, np.r_[cuts[1:], len(row)], strict=True))
                packed = [pa.array([x[a:b].tobytes() for a, b in runs], pa.binary()) for x in (names[row], codes[row], window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), curve), pa.int32()), pa.array(to[cuts], pa.int64()), pa.array(asks[cuts]), *packed],
                    names=["curve", "stripe", "asks", "names", "codes", "windows"])
    return run


def _search(size: int, most: int):
    """The best codes in each query's window of one stripe."""
    def run(table: pa.Table) -> pa.Table:
        sides = []
        for asks in (False, True):
            rows = table.filter(pa.array(table.column("asks").to_numpy() == asks))
            joined = [b"".join(x.as_py() for x in rows.column(c)) for c in ("names", "codes", "windows")]
            sides.append([np.frombuffer(joined[0], np.int64), np.frombuffer(joined[1], np.int8).reshape(-1, size), np.frombuffer(joined[2]).reshape(-1, 2)])
        (names, codes, windows), (queries, asked, reached) = sides
        order = np.argsort(windows[:, 0])
        names, codes, places = names[order], codes[order].astype(np.float32), windows[order, 0]
        length = np.sqrt((codes * codes).sum(axis=1))
        low, high = np.searchsorted(places, reached[:, 0]), np.searchsorted(places, reached[:, 1], side="right")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for query, code, a, b in zip(queries, asked, low, high, strict=True):
            near = codes[a:b] @ code.astype(np.float32) / length[a:b]
            own = names[a:b]
            if len(near) > most:
                chosen = np.flatnonzero(near >= np.partition(near, -most)[-most])
                chosen = chosen[np.lexsort((own[chosen], -near[chosen]))[:most]]
                near, own = near[chosen], own[chosen]
            found.append((np.full(len(near), query), own, near))
        query, name, near = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"query": query, "name": name, "near": near})
    return run


def _score(size: int):
    """Exact cosine of each query and candidate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = cosine(_vectors(batch.column("asked"), size), _vectors(batch.column("embedding"), size))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("ids"), pa.array(scores)], names=["query", "ids", "score"])
    return run


def cosine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision, the same wherever it is computed."""
    return (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, curves: int = CURVES, recall: float = 0.95, least_reach_rows: int = 100) -> DataFrame:
    """The ``k`` nearest rows by cosine for each query among ``vectors`` (vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id,
    and a query is not its own answer.  Curves are cut by a sample of up to 20,000
    distinct vectors, and windows are wide enough to find ``recall`` of the nearest
    neighbours within it, and at least ``least_reach_rows`` to either side; every row is
    indexed.  Vectors that are null or zero or have a null or non-finite component take
    no part, nor do rows without an id or vectors of another length than most.  Rows that
    repeat id and vector count once.  Without two usable rows the result is empty.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).distinct()
    lengths = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size = lengths.size if lengths else 1
    rows = rows.filter(F.size("embedding") == size)
    least = Window.partitionBy("embedding").orderBy("vec_id")
    ids = rows.withColumn("place", F.row_number().over(least)).filter(F.col("place") <= k + 1)
    ids = ids.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asking = rows.filter("asks").select("vec_id", "embedding")
    distinct = ids.join(asking.select("embedding").distinct().withColumn("wanted", F.lit(True)), "embedding", "left")
    distinct = distinct.select(F.col("ids")[0].alias("name"), "ids", "embedding", F.coalesce("wanted", F.lit(False)).alias("wanted")).checkpoint()

    count = distinct.count()
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).toArrow().column("embedding")
    sample = _vectors(sample.combine_chunks(), size) if count else np.ones((1, size))
    fitted = fit_curves(sample, curves)
    reach = max(measure_reach(sample, fitted, k, recall), least_reach_rows / max(1, count))
    dealt = distinct.select("name", "embedding", "wanted").mapInArrow(
        _deal(fitted, size, count // STRIPE_ROWS + 1, reach), "curve int, stripe long, asks boolean, names binary, codes binary, windows binary")
    most = SPARE * (k + 1)
    found = dealt.groupBy("curve", "stripe").applyInArrow(_search(size, most), "query long, name long, near float").distinct()

    best = Window.partitionBy("query").orderBy(F.desc("near"), "name")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most).select("query", "name")
    asked = distinct.filter("wanted").select(F.col("name").alias("query"), F.col("embedding").alias("asked"))
    pairs = found.join(distinct.select("name", "ids", "embedding"), "name").join(asked, "query").select("query", "ids", "asked", "embedding")
    answers = pairs.mapInArrow(_score(size), "query long, ids array<long>, score double").select("query", F.explode("ids").alias("vec_id"), "score")
    named = asked.join(asking.toDF("query_id", "asked"), "asked").select("query", "query_id")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = named.join(answers, "query").filter("query_id != vec_id").withColumn("rank", F.row_number().over(ranked))
    return answers.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
