"""Patient utilization clusters: k-means over standardized patient features.

Lloyd's iterations run as Spark aggregations: each pass assigns every
patient to the nearest of k centroids (held as literals, k x 4 numbers) and
averages the members per cluster with partial aggregation; only the k new
centroids return to the driver.  Passes repeat until the centroids stop
changing, so at the end every centroid is the mean of its members and every
patient sits with a nearest centroid.  Spark MLlib's k-means|| picks the
starting centroids.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.marts import dim_patient, fact_from_folder

FEATURES = ("total_encounters", "avg_length_of_stay_days", "avg_num_medications", "avg_num_lab_procedures")
K = 4
SEED = 7


def standardized_features(patients: DataFrame, features=FEATURES) -> DataFrame:
    """Known patients with each feature scaled to mean 0 and population deviation 1 (NULL becomes 0)."""
    known = patients.where(F.col("patient_id").isNotNull()).select("patient_id", *features)
    stats = known.agg(*[F.avg(f).alias(f"mu_{f}") for f in features],
                      *[F.stddev_pop(f).alias(f"sd_{f}") for f in features]).first()
    cols = []
    for f in features:
        mu, sd = stats[f"mu_{f}"], stats[f"sd_{f}"]
        z = (F.col(f) - F.lit(mu or 0.0)) / F.lit(sd) if sd else F.lit(0.0)
        cols.append(F.coalesce(z.cast("double"), F.lit(0.0)).alias(f))
    return known.select("patient_id", *cols)


def _sq_distance(centroid, features) -> Column:
    total = None
    for f, c in zip(features, centroid):
        term = (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def _assign(points: DataFrame, centroids, features) -> Column:
    """Index of the nearest centroid (lowest index on ties)."""
    dists = F.array(*[F.struct(_sq_distance(c, features).alias("d"), F.lit(i).alias("i"))
                      for i, c in enumerate(centroids)])
    return F.array_min(dists)["i"]


def _centroids(points: DataFrame, assignment: Column, features) -> dict:
    """Mean of each non-empty cluster's members (at most k rows reach the driver)."""
    rows = points.groupBy(assignment.alias("cluster_id")).agg(*[F.avg(f).alias(f) for f in features]).collect()
    return {r["cluster_id"]: [r[f] for f in features] for r in rows}


def lloyd(points: DataFrame, initial, features=FEATURES):
    """Iterate assignment and averaging until no point changes its cluster.

    Every pass lowers the total squared distance, so the iteration ends.
    """
    centroids = [list(map(float, c)) for c in initial]
    k = len(centroids)
    if points.select(*features).distinct().limit(k).count() < k:
        raise ValueError(f"{k} clusters need at least {k} distinct points")
    while True:
        found = _centroids(points, _assign(points, centroids, features), features)
        if len(found) < k:
            # Re-seed an empty cluster with the point farthest from its centroid.
            nearest = F.least(*[_sq_distance(c, features) for c in centroids])
            far = points.orderBy(F.desc(nearest)).first()
            for i in range(k):
                if i not in found:
                    found[i] = [far[f] for f in features]
        new = [found[i] for i in range(k)]
        moved = points.where(_assign(points, new, features) != _assign(points, centroids, features))
        centroids = new
        if moved.isEmpty():
            return centroids


def patient_utilization_clusters(patients: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """``patient_id, cluster_id, distance`` for every known patient."""
    points = standardized_features(patients).persist()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    start = KMeans(k=k, seed=seed, featuresCol="features", maxIter=20).fit(vectors).clusterCenters()
    while len(start) < k:
        start.append(start[-1])
    centroids = lloyd(points, start)
    assignment = _assign(points, centroids, FEATURES)
    chosen = F.element_at(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids]), assignment + 1)
    sq = None
    for j, f in enumerate(FEATURES):
        term = (F.col(f) - chosen[j]) * (F.col(f) - chosen[j])
        sq = term if sq is None else sq + term
    return points.select("patient_id", assignment.cast("int").alias("cluster_id"), F.sqrt(sq).alias("distance"))


def patient_utilization_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_utilization_clusters(dim_patient(fact_from_folder(spark, folder)))
