"""Additive effects of categorical factors on the log-odds of a 0/1 flag.

Every value of a factor has an effect of its own, NULL included, and squared
effects are penalised.  That makes the best fit unique without a reference
value and pulls the effects of rare values towards none.

Rows with equal factor values are counted together once.  Each Newton step is
then one pass over these counts, in which every task sums its share of the
gradient and the curvature.  The driver holds one number for each pair of
values, so factors should have thousands of values at most, not millions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir

MAX_STEPS = 100
TOLERANCE = 1e-9


class Effects(NamedTuple):
    """A fitted model: the intercept, then one effect for each value of each factor."""

    values: dict[str, list[str | None]]
    weights: np.ndarray

    def first(self, factor: str) -> int:
        """Place of the factor's first value in ``weights``."""
        names = list(self.values)
        return 1 + sum(len(self.values[name]) for name in names[: names.index(factor)])

    def of(self, factor: str) -> dict[str | None, float]:
        return {value: float(self.weights[self.first(factor) + k]) for k, value in enumerate(self.values[factor])}

    def places(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """For the intercept and each factor, the places of the rows' values in ``weights``."""
        found = [np.zeros(batch.num_rows, dtype=np.int64)]
        for factor, values in self.values.items():
            column = batch.column(factor)
            found.append(self.first(factor) + pc.index_in(column, value_set=pa.array(values, column.type)).to_numpy(zero_copy_only=False))
        return found


def count_cells(rows: DataFrame, factors: list[str], flag: str) -> DataFrame:
    """Rows (``n``) and flagged rows (``flagged``) for each combination of factor values, as text."""
    checkpoint_dir(rows.sparkSession)
    cells = rows.select(*(F.col(c).cast("string").alias(c) for c in factors), F.col(flag).cast("long").alias("flagged"))
    return cells.groupBy(*factors).agg(F.count(F.lit(1)).alias("n"), F.sum("flagged").alias("flagged")).checkpoint()


def _share(model: Effects) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = len(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, curve = 0.0, np.zeros(size), np.zeros(size * size)
        for batch in batches:
            n, flagged = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("n", "flagged"))
            places = model.places(batch)
            odds = sum(model.weights[p] for p in places)
            risk = 1 / (1 + np.exp(-odds))
            loss += float((n * np.logaddexp(0, odds) - flagged * odds).sum())
            for a in places:
                np.add.at(slope, a, n * risk - flagged)
                for b in places:
                    np.add.at(curve, a * size + b, n * risk * (1 - risk))
        total = np.concatenate([[loss], slope, curve])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["place", "part"])
    return run


def fit_effects(cells: DataFrame, penalties: dict[str, float]) -> Effects | None:
    """Fit the effects of the factors in ``penalties`` to counted ``cells``.

    Minimises minus the log-likelihood plus, for each factor, its penalty times its
    summed squared effects.  Returns None where no row or every row is flagged, and
    fails if the fit does not converge.
    """
    n, flagged = cells.agg(F.sum("n"), F.sum("flagged")).first()
    if not n or not 0 < flagged < n:
        return None
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in penalties)))
    found = cells.select(pairs.alias("pair")).distinct().select("pair.*").collect()
    values = {f: sorted((r.value for r in found if r.factor == f), key=lambda x: (x is None, x or "")) for f in penalties}
    ridge = 2 * np.concatenate([[0.0], *(np.full(len(values[f]), penalties[f]) for f in penalties)])
    size = len(ridge)

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = cells.mapInArrow(_share(Effects(values, weights)), "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
        total = np.zeros(1 + size + size * size)
        total[parts.column("place").to_numpy()] = parts.column("part").to_numpy()
        curve = total[1 + size:].reshape(size, size) + np.diag(ridge)
        return total[0] + (ridge * weights**2).sum() / 2, total[1: 1 + size] + ridge * weights, curve

    weights = np.zeros(size)
    weights[0] = np.log(flagged / (n - flagged))
    loss, slope, curve = measure(weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < TOLERANCE:
            return Effects(values, weights - step)
        new = measure(weights - step)
        if new[0] > loss + 1e-9 * abs(loss):  # too far: go half the way, then measure again
            step = step / 2
            new = measure(weights - step)
        weights = weights - step
        loss, slope, curve = new
    raise RuntimeError(f"the effects did not converge in {MAX_STEPS} steps")
