"""Mine hard negatives: rows of another label that score almost as high as a positive.

Every vector keeps its angles to a few reference directions.  By the triangle
inequality, two vectors' angles to one direction bound the angle between them, and
times both norms they bound the inner product.  Vectors with like angles lie in one
window, so a few numbers bound the scores of a whole window, and only windows that can
hold an answer are scored, in exact integers.

Each anchor is searched twice: for its positives, whose scores then set the limits of
its negatives.  Windows are gathered and cut into blocks of bounded size, as are the
anchors, so neither a common label nor copies of one vector fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir

SAMPLE_ROWS = 2_000
DIRECTIONS, RINGS, LABEL_GROUPS = 8, 8, 16
BLOCK_ROWS = 16_384
_CHUNK = 64
_LARGEST_NORM = 2.0**26  # products of two such norms are exact in double precision
_FEATURES = ["vec_id", "label", "asks", "window", "norm", "angles", "vector"]
_SEARCHED = "block long, part int, asks boolean, vec_id long, label long, vector binary, limits array<struct<of:long,low:long,high:long>>"


class Directions(NamedTuple):
    """Reference directions, the rings of angles around each, and the sampled rows."""

    units: np.ndarray
    rings: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray


class Windows(NamedTuple):
    """What bounds the scores of each window, and the blocks that hold its rows."""

    nearest: np.ndarray  # smallest angle to each direction
    farthest: np.ndarray
    norms: np.ndarray  # smallest and largest
    first_block: np.ndarray
    blocks: np.ndarray


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_units(vectors) @ directions.T, -1, 1))


def fit_directions(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Directions:
    """Take sampled vectors that lie far from each other as directions, and cut the angles around them evenly."""
    if not len(vectors):
        vectors = np.ones((1, vectors.shape[1]))
        return Directions(_units(vectors), np.zeros((1, RINGS - 1)), vectors[:0], labels, ids)
    units, chosen = _units(vectors), [0]
    nearness = units @ units[0]
    while len(chosen) < min(DIRECTIONS, len(units)):
        chosen.append(int(np.argmin(nearness)))
        nearness = np.maximum(nearness, units @ units[chosen[-1]])
    angles = _angles(vectors, units[chosen])
    home = angles.argmin(axis=1)
    shares = np.arange(1, RINGS) / RINGS
    rings = np.stack([np.quantile(angles[home == k, k], shares) if (home == k).any() else np.zeros(RINGS - 1) for k in range(len(chosen))])
    return Directions(units[chosen], rings, vectors, labels, ids)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors stored as 32-bit integers, as doubles."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), "<i4").reshape(-1, size).astype(np.float64)


def _scale(scale: int, size: int):
    """Scaled and rounded vectors as 32-bit integers, without those that are too long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
            exact = np.linalg.norm(whole, axis=1) <= _LARGEST_NORM
            batch, whole = batch.filter(pa.array(exact)), whole[exact].astype("<i4")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "asks")), pa.array([x.tobytes() for x in whole], pa.binary())], names=["vec_id", "label", "asks", "vector"])
    return run


def _describe(found: Directions, size: int):
    """Add each vector's norm, angles and window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), size)
            angles = _angles(vectors, found.units)
            home = angles.argmin(axis=1)
            ring = (angles[np.arange(len(home)), home][:, None] >= found.rings[home]).sum(axis=1)
            window = (batch.column("label").to_numpy() % LABEL_GROUPS * len(found.units) + home) * RINGS + ring
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "asks")), pa.array(window.astype(np.int32)), pa.array(np.linalg.norm(vectors, axis=1)),
                 pa.FixedSizeListArray.from_arrays(angles.ravel(), angles.shape[1]).cast(pa.list_(pa.float64())), batch.column("vector")], names=_FEATURES)
    return run


def summarise_windows(rows: DataFrame, directions: int) -> Windows:
    """Bounds of each window, whose number is fixed, and how its rows are dealt to blocks of even size."""
    each = [F.col("angles")[k] for k in range(directions)]
    found = rows.groupBy("window").agg(
        F.count("*").alias("n"), F.array(*map(F.min, each)).alias("nearest"), F.array(*map(F.max, each)).alias("farthest"),
        F.array(F.min("norm"), F.max("norm")).alias("norms")).orderBy("window").collect()
    total = LABEL_GROUPS * directions * RINGS
    n, nearest, farthest, norms = np.zeros(total, np.int64), np.zeros((total, directions)), np.zeros((total, directions)), np.zeros((total, 2))
    for r in found:
        n[r.window], nearest[r.window], farthest[r.window], norms[r.window] = r.n, r.nearest, r.farthest, r.norms
    ahead = np.cumsum(n) - n
    first = ahead // BLOCK_ROWS
    return Windows(nearest, farthest, norms, first, np.where(n > 0, (ahead + n - 1) // BLOCK_ROWS - first + 1, 0))


def score_bounds(angles: np.ndarray, norms: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any row of each window, widened for rounding."""
    low, high = np.zeros((len(angles), len(windows.norms))), np.full((len(angles), len(windows.norms)), np.pi)
    for k in range(angles.shape[1]):
        own = angles[:, k, None]
        low = np.maximum(low, np.maximum(own - windows.farthest[:, k], windows.nearest[:, k] - own))
        high = np.minimum(high, np.minimum(own + windows.farthest[:, k], 2 * np.pi - own - windows.nearest[:, k]))
    most, least = np.cos(np.maximum(low - 1e-6, 0)), np.cos(np.minimum(high + 1e-6, np.pi))
    reach = norms[:, None, None] * windows.norms
    return np.min(least[:, :, None] * reach, axis=2) - 1, np.max(most[:, :, None] * reach, axis=2) + 1


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest finite scores of each row; the first of equal ones go ahead."""
    k = min(k, scores.shape[1])
    if not k:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _wanted(scores: np.ndarray, same: np.ndarray, alike: bool, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores within the limits and of rows that share the label, or do not; others are -inf."""
    return np.where((same == alike) & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)


def _limits(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, name, least and greatest score of all limits in a column of lists."""
    owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    flat = column.flatten()
    return owner, *(flat.field(c).to_numpy() for c in ("of", "low", "high"))


def _deal(found: Directions, windows: Windows, size: int, parts: int, alike: bool, k: int):
    """Send rows to their block, and anchors to all blocks that can hold one of their ``k`` best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = np.arange(len(windows.norms)) // (len(found.units) * RINGS)
        last = int((windows.first_block + windows.blocks).max(initial=1))
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids, label, window = (batch.column(c).to_numpy() for c in ("vec_id", "label", "window"))
                asks = batch.column("asks").to_numpy(zero_copy_only=False)
                block = windows.first_block[window] + np.abs(ids * 2_654_435_761 >> 12) % np.maximum(windows.blocks[window], 1)
                holds = np.flatnonzero(~asks)
                row, to, part = np.repeat(holds, parts), np.repeat(block[holds], parts), np.tile(np.arange(parts), len(holds))
                asking = batch.filter(batch.column("asks"))
                if asking.num_rows:
                    angles = asking.column("angles").flatten().to_numpy().reshape(asking.num_rows, -1)
                    low, high = score_bounds(angles, asking.column("norm").to_numpy(), windows)
                    owner, _, least, most = _limits(asking.column("limits"))
                    mine = label[asks]
                    same = mine[owner, None] == found.labels
                    own = ids[asks][owner, None] == found.ids
                    sampled = _wanted(_matrix(asking.column("vector"), size)[owner] @ found.vectors.T, same, alike, least, most)
                    sampled[own] = -np.inf
                    if k <= sampled.shape[1]:  # k sampled rows score this much, so the k best do
                        least = np.maximum(least, -np.partition(-sampled, k - 1, axis=1)[:, k - 1])
                    open_windows = (high[owner] >= least[:, None]) & (low[owner] <= most[:, None]) & (windows.blocks > 0)
                    if alike:
                        open_windows &= group == mine[owner, None] % LABEL_GROUPS
                    reached = np.zeros((asking.num_rows, last + 1), np.int64)
                    limit, window = np.nonzero(open_windows)
                    np.add.at(reached, (owner[limit], windows.first_block[window]), 1)
                    np.add.at(reached, (owner[limit], windows.first_block[window] + windows.blocks[window]), -1)
                    anchor, reach = np.nonzero(np.cumsum(reached, axis=1) > 0)
                    anchor = np.flatnonzero(asks)[anchor]
                    row, to, part = np.r_[row, anchor], np.r_[to, reach], np.r_[part, np.abs(ids[anchor] * 2_654_435_761 >> 12) % parts]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int64)), pa.array(part.astype(np.int32)), *(taken.column(c) for c in ("asks", "vec_id", "label", "vector", "limits"))],
                    names=["block", "part", "asks", "vec_id", "label", "vector", "limits"])
    return run


def _search(size: int, alike: bool, k: int):
    """The ``k`` best rows of one block within each limit of the anchors sent to it."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        asks = table.column("asks")
        anchors, rows = (x.combine_chunks().to_batches() for x in (table.filter(asks), table.filter(pa.compute.invert(asks))))
        found = [np.zeros((4, 0), np.int64)]
        if anchors and rows:
            ids, label, vectors = rows[0].column("vec_id").to_numpy(), rows[0].column("label").to_numpy(), _matrix(rows[0].column("vector"), size)
            for at in range(0, anchors[0].num_rows, _CHUNK):
                batch = anchors[0].slice(at, _CHUNK)
                names = batch.column("vec_id").to_numpy()
                scores = _matrix(batch.column("vector"), size) @ vectors.T
                scores[names[:, None] == ids] = -np.inf  # no row answers itself
                same = batch.column("label").to_numpy()[:, None] == label
                owner, of, low, high = _limits(batch.column("limits"))
                for part in np.array_split(np.arange(len(owner)), len(owner) // _CHUNK + 1):
                    row, column = _best(_wanted(scores[owner[part]], same[owner[part]], alike, low[part], high[part]), k)
                    who = owner[part][row]
                    found.append(np.stack([names[who], of[part][row], ids[column], scores[who, column].astype(np.int64)]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "of", "vec_id", "score"])
    return run


def _best_rows(rows: DataFrame, queries: DataFrame, found: Directions, windows: Windows, size: int, parts: int, alike: bool, k: int) -> DataFrame:
    """For each limit of each query, its ``k`` best rows: anchor_id, of, rank, vec_id, score."""
    asked = queries.unionByName(rows.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    dealt = asked.mapInArrow(_deal(found, windows, size, parts, alike, k), _SEARCHED)
    best = dealt.groupBy("block", "part").applyInArrow(_search(size, alike, k), "anchor_id long, of long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor among ``vectors`` (vec_id, embedding, label).

    Components count as ``floor(scale * x)``, and a score is the inner product of two
    such vectors.  An anchor's positives are the ``positives`` best other rows of its
    label.  For each positive, the negatives are the best rows of other labels whose score
    is within ``percent`` of the positive's.  Ties go to the smaller vec_id.  Returns
    anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score; a
    positive without such rows has none.

    Rows without an id, label or vector, with null or non-finite components, or of another
    length than most take no part, nor do vectors longer than 2**26 in scaled units, whose
    scores would not be exact.  Of rows that repeat an id, one counts.  Zero vectors score 0.
    An empty table gives an empty result.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), is_anchor.alias("asks"), F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size = lengths.size if lengths and lengths.size else 1
    rows = rows.filter(F.size("embedding") == size).mapInArrow(_scale(scale, size), "vec_id long, label long, asks boolean, vector binary")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*").checkpoint()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow().combine_chunks()
    found = fit_directions(*(_matrix(sample.column("vector"), size), *(np.asarray(sample.column(c)) for c in ("label", "vec_id"))))
    rows = rows.mapInArrow(_describe(found, size), "vec_id long, label long, asks boolean, window int, norm double, angles array<double>, vector binary")
    windows = summarise_windows(rows, len(found.units))
    anchors = rows.filter("asks")
    parts = anchors.count() // BLOCK_ROWS + 1
    limits = lambda of, low, high: F.struct(of.alias("of"), low.alias("low"), high.alias("high"))

    whole = F.array(limits(F.lit(0).cast("long"), F.lit(-2**53), F.lit(2**53)))
    near = _best_rows(rows, anchors.withColumn("limits", whole), found, windows, size, parts, True, positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # Below 0 the lower limit would be the greater one, so such positives have no negatives.
    score = F.col("positive_score")
    bands = near.filter("positive_score >= 0").select("anchor_id", limits(score, F.expr(f"({percent[0]} * positive_score + 99) div 100"), F.expr(f"{percent[1]} * positive_score div 100")).alias("limit")).distinct()
    bands = bands.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("limit").alias("limits"))
    far = _best_rows(rows, anchors.join(bands, "vec_id"), found, windows, size, parts, False, negatives)
    far = far.select("anchor_id", F.col("of").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
