"""Fits with few trees on small made-up panels: clusters, horizons and site groups."""

import datetime as dt
import threading

import pytest

from loopcount.operators import clusters
START = dt.date(2025, 1, 1)


def test_sites_of_one_shape_share_a_cluster(spark):
    def profile(site):
        peak = [7, 12, 18][site % 3]
        return [(0.6 + site / 1000 if hour == peak else (0.4 - site / 1000) / 23) for hour in range(24)]

    profiles = spark.createDataFrame([(site, profile(site)) for site in range(30)], "site_id long, profile array<double>")
    found = clusters.kmeans_sites(profiles, max_k=3, n_starts=4).collect()
    shapes = {(r.site_id % 3, r.cluster_id) for r in found}
    assert len(found) == 30 and len(shapes) == 3
    # Clusters are numbered by their centres: an evening peak has the smallest morning share.
    assert {c for _, c in shapes} == {0, 1, 2} and (0, 2) in shapes
    assert all(r.silhouette_score > 0.9 for r in found)
    alone = clusters.kmeans_sites(profiles.limit(1)).collect()
    assert [(r.cluster_id, r.silhouette_score) for r in alone] == [(0, 0.0)]
