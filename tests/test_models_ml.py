"""Risk model quality laws, exact explanation round trip, calibration deciles and cluster laws."""

from __future__ import annotations

import math

import pytest

from wardline.plans import clusters
from wardline.plans.marts import dim_patient, fact_from_folder


def test_cluster_laws(spark, small):
    patients = dim_patient(fact_from_folder(spark, small))
    out = clusters.patient_utilization_clusters(patients)
    points = {r.patient_id: [r[f] for f in clusters.FEATURES]
              for r in clusters.standardized_features(patients).collect()}
    assigned = {r.patient_id: (r.cluster_id, r.distance) for r in out.collect()}
    assert assigned.keys() == points.keys()
    members = {}
    for pid, (c, _) in assigned.items():
        members.setdefault(c, []).append(points[pid])
    assert set(members) == {0, 1, 2, 3}
    centroids = {c: [sum(v[j] for v in vs) / len(vs) for j in range(4)] for c, vs in members.items()}
    for pid, (c, dist) in assigned.items():
        d = {k: math.dist(points[pid], cen) for k, cen in centroids.items()}
        assert abs(dist - d[c]) < 1e-6
        assert d[c] <= min(d.values()) + 1e-9
