"""Nearest centres with and without skipped distances, and the choice of the number of clusters."""

import numpy as np

from loadshape.operators import clustering, deliveries
from loadshape.plans import cluster_queries
from loadshape.sources.tables import read_profiles


def test_skipped_centres_change_nothing():
    rng = np.random.default_rng(3)
    centres = np.concatenate([rng.uniform(0, 100, (12, 1)) + rng.normal(0, 3, (12, 142)), np.full((2, 142), 50.0)])
    x = np.concatenate([centres[rng.integers(0, 14, 800)] + rng.normal(0, 5, (800, 142)), centres, np.full((1, 142), 51.0)])
    every = ((x[:, None, :] - centres) ** 2).sum(axis=2)
    found = clustering.centre_distances(x, centres)
    seen = np.isfinite(found)
    assert np.allclose(found[seen], every[seen]) and seen.mean() < 0.5
    pick, dist = clustering.nearest_centres(x, centres)
    assert (pick == np.argmax(every <= every.min(axis=1, keepdims=True) * (1 + 1e-9), axis=1)).all()
    assert np.allclose(dist, every.min(axis=1))


def test_cost_of_each_number_of_clusters(spark, sf0001):
    rows = cluster_queries.kmeans_k_sweep(spark, sf0001, ks=(2, 4)).collect()
    valid = deliveries.valid_days(read_profiles(spark, sf0001))
    assert [(r.k, r.days) for r in rows] == [(k, valid.count()) for k in (2, 4)]
    for row in rows:
        centres, _ = clustering.fit_kmeans(valid, k=row.k)
        assert np.isclose(row.wssse, clustering.clustering_cost(clustering.assign(valid, {1: centres})).first().wssse)
    assert rows[0].wssse > rows[1].wssse


def test_features_are_finished_rows_that_the_fit_caches_itself(spark, sf0001):
    valid = deliveries.valid_days(read_profiles(spark, sf0001))
    features = clustering.kmeans_features(valid)
    assert features.count() == valid.count()
    assert not features.storageLevel.useMemory and not features.storageLevel.useDisk
    assert not features.inputFiles()
