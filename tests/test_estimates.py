"""Queries without a SQL statement, checked against brute-force computations on the project tables."""

import math

import numpy as np
import pandas as pd

from loadshape.operators import clustering, deliveries
from loadshape.plans import cluster_queries, profile_queries
from loadshape.sources.tables import read_centroids, read_profiles


def _valid_pdf(spark, root):
    return deliveries.valid_days(read_profiles(spark, root)).toPandas()


def _rank_ok(values, estimate, q, tol=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = np.searchsorted(v, estimate, side="left")
    hi = np.searchsorted(v, estimate, side="right")
    target = q * n
    return (lo - tol * n) <= target <= (hi + tol * n)


def test_distinct_sensors_within_ten_percent(spark, sf001):
    got = profile_queries.approx_distinct_sensors_per_day(spark, sf001).toPandas()
    raw = read_profiles(spark, sf001).select("sensor", "day").toPandas()
    exact = raw.groupby("day").sensor.nunique()
    rows = raw.groupby("day").size()
    for r in got.itertuples():
        assert r.deliveries == rows[r.day]
        assert abs(r.sensors - exact[r.day]) <= 0.1 * exact[r.day]
    assert len(got) == len(exact)


def test_slot_percentiles_rank_error(spark, sf001):
    got = profile_queries.approx_slot_percentiles(spark, sf001).toPandas()
    x = np.vstack(_valid_pdf(spark, sf001).readings.to_numpy())
    assert sorted(got.slot) == list(range(144))
    for r in got.itertuples():
        col = x[:, r.slot]
        assert r.n == len(col)
        assert _rank_ok(col, r.p50, 0.5) and _rank_ok(col, r.p95, 0.95)


def test_load_curves_are_member_means(spark, sf001):
    got = cluster_queries.cluster_load_curves(spark, sf001).toPandas()
    assigned = cluster_queries.assign_clusters(spark, sf001).toPandas()
    valid = _valid_pdf(spark, sf001)
    merged = assigned.merge(valid[["sensor", "day", "readings"]], on=["sensor", "day"])
    for r in got.itertuples():
        members = merged[(merged.set_id == r.set_id) & (merged.cluster == r.cluster)]
        assert r.members == len(members)
        assert np.allclose(r.curve, np.vstack(members.readings.to_numpy()).mean(axis=0), rtol=1e-9, atol=1e-9)


def test_late_data_label_changes_brute_force(spark, sf001):
    got = profile_queries.late_data_label_changes(spark, sf001).toPandas()
    raw = read_profiles(spark, sf001).toPandas()

    def labels_of(df):
        df = df.sort_values("received_at").groupby(["sensor", "day"]).tail(1)
        ok = df.readings.map(lambda r: r is not None and len(r) == 144 and not any(v is None or (isinstance(v, float) and math.isnan(v)) for v in r))
        v = df[ok].copy()
        v["m"] = v.readings.map(lambda r: sum(r[1:144]) / 143)
        v = v.sort_values(["sensor", "day"])
        v["label"] = v.groupby("sensor").m.shift(-1)
        return {(s, d): lab for s, d, lab in zip(v.sensor, v.day, v.label) if not pd.isna(lab)}

    deadline = pd.to_datetime(raw.day) + pd.Timedelta(hours=48)
    on_time = labels_of(raw[pd.to_datetime(raw.received_at) < deadline])
    final = labels_of(raw)
    want = set()
    for k in set(on_time) | set(final):
        a, b = on_time.get(k), final.get(k)
        if a is None or b is None or abs(a - b) > 1e-9 * max(abs(a), abs(b)):
            want.add(k)
    assert {(r.sensor, r.day) for r in got.itertuples()} == want


def test_kmeans_centroids_laws(spark, sf001):
    got = cluster_queries.kmeans_centroids(spark, sf001).toPandas().sort_values("cluster")
    n_valid = len(_valid_pdf(spark, sf001))
    assert list(got.cluster) == [0, 1, 2, 3, 4]
    assert got.members.sum() == n_valid and (got.members > 0).all()
    assert list(got.level) == sorted(got.level)
    for r in got.itertuples():
        assert len(r.centroid) == 142 and math.isclose(r.level, sum(r.centroid) / 143, rel_tol=1e-12)


def test_profile_clustering_job_laws(spark, sf001, scratch):
    report = cluster_queries.profile_clustering_job(spark, sf001, out=scratch + "/clusters").toPandas()
    valid = _valid_pdf(spark, sf001)
    assert len(report) == len(valid)
    assert report.groupby("cluster")["level"].nunique().max() == 1
    centres, _ = clustering.fit_kmeans(deliveries.valid_days(read_profiles(spark, sf001)))
    c = np.array([v for _, v in centres])
    x = np.vstack(valid.merge(report, on=["sensor", "day"]).readings.to_numpy())[:, 1:143]
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    chosen = valid.merge(report, on=["sensor", "day"]).cluster.to_numpy()
    assert np.all(d2[np.arange(len(x)), chosen] <= d2.min(axis=1) * (1 + 1e-9) + 1e-12)
    levels = spark.read.csv(scratch + "/clusters/levels", schema="cluster int, level double").collect()
    assert len(levels) == 5
    cost = spark.read.parquet(scratch + "/clusters/cost").first()
    assert math.isclose(cost.wssse, report.sq_dist.sum(), rel_tol=1e-9)


def test_centre_set_assignment_is_nearest(spark, sf0001):
    centres = clustering.load_centres(read_centroids(spark, sf0001))
    got = cluster_queries.assign_clusters(spark, sf0001).toPandas()
    valid = _valid_pdf(spark, sf0001)
    x = {(r.sensor, r.day): np.asarray(r.readings)[1:143] for r in valid.itertuples()}
    for r in got.itertuples():
        c = np.array([v for _, v in centres[r.set_id]])
        d2 = ((x[(r.sensor, r.day)][None, :] - c) ** 2).sum(axis=1)
        assert r.cluster == int(np.flatnonzero(d2 <= d2.min() * (1 + 1e-9))[0])
        assert math.isclose(r.sq_dist, d2[r.cluster], rel_tol=1e-9)


def test_nearest_days_match_brute_force_with_small_blocks(spark, sf0001):
    from loadshape.operators import shapes

    valid_df = deliveries.valid_days(read_profiles(spark, sf0001))
    got = {(r.sensor, r.day): (r.nearest_day, r.distance) for r in shapes.nearest_days(valid_df, block_days=5).collect()}
    same = {(r.sensor, r.day): (r.nearest_day, r.distance) for r in shapes.nearest_days(valid_df).collect()}
    valid = valid_df.toPandas()
    want = {}
    for sensor, g in valid.groupby("sensor"):
        g = g.sort_values("day")
        x = np.vstack(g.readings.to_numpy())
        days = g.day.to_list()
        for i, d in enumerate(days):
            dist = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            dist[i] = np.inf
            if not np.isfinite(dist.min()):
                continue
            m = dist.min()
            j = int(np.flatnonzero(dist <= m * (1 + 1e-9) + 1e-12)[0])
            want[(sensor, d)] = (days[j], m)
    assert set(got) == set(want) == set(same)
    for k, (day, dist) in want.items():
        assert got[k][0] == day and same[k][0] == day
        assert math.isclose(got[k][1], dist, rel_tol=1e-9) and math.isclose(same[k][1], dist, rel_tol=1e-9)
