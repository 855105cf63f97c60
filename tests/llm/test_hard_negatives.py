"""Hard negatives against a search of all rows, on small tables that the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import hard_negatives
from wardline.llm.hard_negatives import fit_directions, mine_hard_negatives, score_bounds


def searched(rows, every=10):
    """The same answers from all pairs."""
    whole = [(k, label, np.floor(np.array(v, np.float64) * 256).astype(np.int64)) for k, v, label in rows]
    matrix, found = np.stack([v for _, _, v in whole]), []
    for anchor, label, vector in whole:
        if anchor % every:
            continue
        ranked = sorted((-int(s), k, other) for s, (k, other, _) in zip(matrix @ vector, whole, strict=True) if k != anchor)
        for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
            fits = [(-s, k) for s, k, other in ranked if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(anchor, positive, rank + 1, k, -p, s) for rank, (s, k) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [16_384, 100])
def test_equals_search_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 8))
    vectors = (centres[random.integers(0, 6, 700)] + random.normal(size=(700, 8)) * 0.4).astype(np.float32).round(1)
    vectors[200:430] = vectors[7]  # a third of all rows share one vector
    vectors[450] = 0
    rows = [(k, [float(x) for x in v], int(random.integers(0, 4))) for k, v in enumerate(vectors)]
    odd = [(700, None, 1), (710, [None] * 8, 1), (720, [float("nan")] * 8, 1), (730, [1.0] * 8, None), (740, [1.0], 1), (None, [1.0] * 8, 1), (750, [1e30] * 8, 1), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("clash"))
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == searched(rows)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_hold(spark):
    random = np.random.default_rng(2)
    rows, asking = random.normal(size=(50, 5)) * 100, random.normal(size=(40, 5)) * 100
    found = fit_directions(rows, np.zeros(50), np.arange(50))
    angles = hard_negatives._angles(rows, found.units)
    norms = np.linalg.norm(rows, axis=1)
    window = hard_negatives.Windows(angles.min(axis=0)[None], angles.max(axis=0)[None], np.array([[norms.min(), norms.max()]]), np.zeros(1), np.ones(1))
    low, high = score_bounds(hard_negatives._angles(asking, found.units), np.linalg.norm(asking, axis=1), window)
    scores = asking @ rows.T
    assert (low[:, 0] <= scores.min(axis=1)).all() and (high[:, 0] >= scores.max(axis=1)).all()
