"""Combinations of diagnoses, drugs and risk flags that are frequent before a readmission."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import DRUG_COLUMNS, icd9_code_type, icd9_integer
from wardline.functions.nulls import null_if_token
from wardline.plans.deliveries import deliveries_table, delivered_rows, latest_versions
from wardline.plans.marts import fct_encounter
from wardline.plans.staging import extract, stg_encounters
from wardline.session import checkpoint_dir

RISK_FLAGS = ("high_utilizer_flag", "long_stay_flag", "complex_case_flag")
LEAST_PERCENT = 1


def stay_items(current: DataFrame) -> DataFrame:
    """``readmitted_30d_flag`` and ``items`` of each stay: diagnosis roots, drugs taken and risk flags, each once."""
    further = ("diagnosis_2_icd9", "diagnosis_3_icd9")
    facts = fct_encounter(stg_encounters(current, carry=DRUG_COLUMNS), carry=(*further, *DRUG_COLUMNS))

    def diagnosis(name: str):
        code = F.col(name)
        return F.when(icd9_code_type(code) == "N", icd9_integer(code).cast("string")).otherwise(F.substring_index(code, ".", 1))

    # As everywhere, a drug without a status counts as taken.
    drugs = [F.when(~null_if_token(F.col(d)).eqNullSafe(F.lit("No")), F.lit(d.replace("_", "-"))) for d in DRUG_COLUMNS]
    flags = [F.when(F.col(f) == 1, F.lit(f)) for f in RISK_FLAGS]
    items = F.array(*map(diagnosis, ("primary_diagnosis_icd9", *further)), *drugs, *flags)
    return facts.select("readmitted_30d_flag", F.array_sort(F.array_distinct(F.array_compact(items))).alias("items"))


def frequent_sets(stays: DataFrame, least: int) -> DataFrame:
    """Every set of items that at least ``least`` stays hold: items, sorted, and n."""
    total = max(stays.count(), 1)
    # The library rounds the share up to a count, so aim between two counts.
    found = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.5) / total).fit(stays).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))


def _count_held(sets: list[tuple[str, ...]]):
    """Count the rows that hold each of ``sets``, which are in order and begin with sets that precede them."""
    names = sorted({item for items in sets for item in items})
    places = [[names.index(item) for item in items] for items in sets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            items = batch.column("items")
            place = pc.index_in(items.flatten(), value_set=pa.array(names, pa.string()))
            known = pc.is_valid(place)
            holds = np.zeros((len(names), batch.num_rows), dtype=bool)
            holds[place.filter(known).to_numpy(), pc.list_parent_indices(items).filter(known).to_numpy()] = True
            bits = np.packbits(holds, axis=1)
            rows = [np.packbits(np.ones(batch.num_rows, dtype=bool))]  # those that hold the first 0, 1, ... items of a set
            for k, at in enumerate(places):
                if at:
                    rows[len(at):] = [rows[len(at) - 1] & bits[at[-1]]]
                counts[k] += np.bitwise_count(rows[-1]).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sets)), pa.int64()), pa.array(counts)], names=["place", "held"])
    return run


def conditions_preceding_readmission(stays: DataFrame, least_percent: float = LEAST_PERCENT) -> DataFrame:
    """Sets of items in at least ``least_percent`` of the stays followed by readmission, with their lift.

    ``stays`` has items and readmitted_30d_flag.  Sets are searched among the readmitted
    stays only.  What they are held by among all stays is then counted in one pass, in
    which every task counts all sets over its own stays.  The driver holds the sets found,
    whose number depends on the share asked for and not on the number of stays.
    """
    spark = stays.sparkSession
    checkpoint_dir(spark)
    readmitted = stays.where("readmitted_30d_flag = 1").select("items").checkpoint()
    back = readmitted.count()
    least = max(1, -int(-back * least_percent // 100))
    # In this order, a set follows the shorter ones that it begins with: they are as frequent, so they were found too.
    before = sorted((tuple(r["items"]), r.n) for r in frequent_sets(readmitted, least).collect())
    # The empty set counts all stays.
    held = stays.select("items").mapInArrow(_count_held([(), *(items for items, _ in before)]), "place long, held long")
    total, *counts = [r.held for r in held.groupBy("place").agg(F.sum("held").alias("held")).orderBy("place").collect()] or [0]
    found = [("+".join(items), len(items), n, n_readmitted, (n_readmitted / n) / (back / total))
             for (items, n_readmitted), n in zip(before, counts, strict=True)]
    return spark.createDataFrame(found, "items string, size int, stays long, readmissions_30d long, lift double")


def conditions_preceding_readmission_job(spark: SparkSession, folder: str) -> DataFrame:
    current = latest_versions(delivered_rows(extract(spark, folder), deliveries_table(spark, folder)))
    return conditions_preceding_readmission(stay_items(current))
