"""Queries and jobs over load-shape clusters: fixed centroid sets and fitted k-means.

Assignments are computed in one projection over valid days (see
``operators.clustering``); the reports on top are aggregations or windows keyed
by sensor or cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadshape.operators import clustering, deliveries
from loadshape.plans.sql_common import VALID_DAYS_CTE
from loadshape.session import job_folder
from loadshape.sources import csv_io
from loadshape.sources.tables import read_centroids, read_profiles


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.valid_days(read_profiles(spark, root))


def _levels_column(centres, set_id: int) -> F.Column:
    """A literal lookup from cluster number to level for one set."""
    pairs = []
    for cl, c in centres[set_id]:
        pairs += [F.lit(int(cl)), F.lit(clustering.level_of(c))]
    return F.element_at(F.create_map(*pairs), F.col("cluster"))


# Nearest centre of every set for every valid day, in DuckDB SQL.
ASSIGNMENTS_CTE = VALID_DAYS_CTE + """,
centres AS (SELECT DISTINCT set_id, cluster, centroid FROM centroid_sets),
dist AS (
    SELECT c.set_id, v.sensor, v.day, c.cluster,
           list_sum(list_transform(range(1, 143),
                    lambda i: (v.readings[i + 1] - c.centroid[i]) * (v.readings[i + 1] - c.centroid[i]))) AS sq
    FROM valid_days v, centres c
),
nearest AS (
    SELECT set_id, sensor, day, min(sq) AS mn FROM dist GROUP BY set_id, sensor, day
),
assigned AS (
    SELECT d.set_id, d.sensor, d.day, CAST(min(d.cluster) AS INTEGER) AS cluster,
           arg_min(d.sq, d.cluster) AS sq_dist
    FROM dist d JOIN nearest n USING (set_id, sensor, day)
    WHERE d.sq <= n.mn + abs(n.mn) * 1e-9
    GROUP BY d.set_id, d.sensor, d.day
)"""


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every valid day's nearest centre in each stored centroid set."""
    centres = clustering.load_centres(read_centroids(spark, root))
    return clustering.assign(_valid(spark, root), centres)


ASSIGN_CLUSTERS_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT set_id, sensor, day, cluster, sq_dist FROM assigned
"""


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each centroid set's within-cluster sum of squared errors over all valid days."""
    centres = clustering.load_centres(read_centroids(spark, root))
    return clustering.clustering_cost(clustering.assign(_valid(spark, root), centres))


CLUSTERING_COST_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT set_id, count(*) AS days, sum(sq_dist) AS wssse FROM assigned GROUP BY set_id
"""


def cluster_distance_bands(spark: SparkSession, root: str, width: float = 50.0) -> DataFrame:
    """How tight each stored cluster is: its days counted by bands of distance to the centre."""
    centres = clustering.load_centres(read_centroids(spark, root))
    return clustering.distance_bands(clustering.assign(_valid(spark, root), centres), width)


CLUSTER_DISTANCE_BANDS_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT set_id, cluster, CAST(floor(sqrt(sq_dist) / 50) AS INTEGER) AS band, count(*) AS days
FROM assigned GROUP BY ALL
"""


def centroid_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each stored centroid's reported level (sum / 143) and plain mean."""
    return clustering.centre_levels(read_centroids(spark, root))


CENTROID_LEVELS_SQL = """
SELECT DISTINCT set_id, cluster, list_sum(centroid) / (len(centroid) + 1) AS level,
       list_sum(centroid) / len(centroid) AS mean_value
FROM centroid_sets
"""


def cluster_overview(spark: SparkSession, root: str, set_id: int = 101, n: int = 400) -> DataFrame:
    """The first ``n`` valid days by (sensor, day) with cluster, day mean and cluster level."""
    centres = clustering.load_centres(read_centroids(spark, root))
    one = {set_id: centres[set_id]}
    first = deliveries.first_rows(_valid(spark, root), n)
    assigned = clustering.assign(first, one, keep=("sensor", "day", "day_mean"))
    return assigned.select("sensor", "day", "cluster", "day_mean", _levels_column(one, set_id).alias("level"))


CLUSTER_OVERVIEW_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()},
firsts AS (SELECT sensor, day, day_mean FROM valid_days ORDER BY sensor COLLATE "C", day LIMIT 400)
SELECT f.sensor, f.day, a.cluster, f.day_mean, list_sum(c.centroid) / 143.0 AS level
FROM firsts f
JOIN assigned a ON a.sensor = f.sensor AND a.day = f.day AND a.set_id = 101
JOIN (SELECT DISTINCT set_id, cluster, centroid FROM centroid_sets) c ON c.set_id = 101 AND c.cluster = a.cluster
"""


def cluster_timeline_rows(spark: SparkSession, root: str, set_id: int = 101, sensor: str = "DG00000000") -> DataFrame:
    """One sensor's valid days in date order with cluster, day mean and cluster level."""
    centres = clustering.load_centres(read_centroids(spark, root))
    one = {set_id: centres[set_id]}
    days = deliveries.select_sensor(_valid(spark, root), sensor)
    assigned = clustering.assign(days, one, keep=("day", "day_mean"))
    return assigned.select("day", "cluster", "day_mean", _levels_column(one, set_id).alias("level")).orderBy("day")


def cluster_timeline(
    spark: SparkSession, root: str, out: str | None = None, set_id: int = 101, sensor: str = "DG00000000"
) -> DataFrame:
    """Write one sensor's timeline rows ordered by day (headed CSV) and return them as written."""
    out = out or job_folder(spark, "cluster_timeline")
    rows = cluster_timeline_rows(spark, root, set_id, sensor)
    csv_io.write_report_csv(rows, out, order_by=("day",), single_file=True)
    return csv_io.read_headed_csv(spark, out, schema=rows.schema)


CLUSTER_TIMELINE_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT a.day, a.cluster, v.day_mean, list_sum(c.centroid) / 143.0 AS level
FROM assigned a
JOIN valid_days v ON v.sensor = a.sensor AND v.day = a.day
JOIN (SELECT DISTINCT set_id, cluster, centroid FROM centroid_sets) c ON c.set_id = a.set_id AND c.cluster = a.cluster
WHERE a.set_id = 101 AND a.sensor = 'DG00000000'
ORDER BY a.day
"""


def cluster_load_curves(spark: SparkSession, root: str) -> DataFrame:
    """Mean full-day load curve of the days assigned to each cluster of each set."""
    centres = clustering.load_centres(read_centroids(spark, root))
    return clustering.load_curves(_valid(spark, root), centres)


def cluster_share_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """How each sensor's valid days spread over the clusters of each set."""
    centres = clustering.load_centres(read_centroids(spark, root))
    assigned = clustering.assign(_valid(spark, root), centres)
    counts = assigned.groupBy("set_id", "sensor", "cluster").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("set_id", "sensor"))
    return counts.withColumn("share", F.col("days") / total)


CLUSTER_SHARE_BY_SENSOR_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT set_id, sensor, cluster, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY set_id, sensor) AS share
FROM assigned GROUP BY set_id, sensor, cluster
"""


def cluster_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of day-to-day cluster moves per sensor; only consecutive calendar days pair up."""
    centres = clustering.load_centres(read_centroids(spark, root))
    assigned = clustering.assign(_valid(spark, root), centres)
    w = Window.partitionBy("set_id", "sensor").orderBy("day")
    pairs = (
        assigned.withColumn("_next_day", F.lead("day").over(w))
        .withColumn("to_cluster", F.lead("cluster").over(w))
        .where(F.col("_next_day") == F.date_add("day", 1))
    )
    return pairs.groupBy("set_id", "sensor", F.col("cluster").alias("from_cluster"), "to_cluster").agg(
        F.count(F.lit(1)).alias("n")
    )


CLUSTER_TRANSITIONS_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT a.set_id, a.sensor, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS n
FROM assigned a JOIN assigned b ON a.set_id = b.set_id AND a.sensor = b.sensor AND b.day = a.day + 1
GROUP BY 1, 2, 3, 4
"""


def cluster_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid days and distinct sensors per cluster and calendar month."""
    centres = clustering.load_centres(read_centroids(spark, root))
    assigned = clustering.assign(_valid(spark, root), centres)
    return assigned.groupBy("set_id", F.trunc("day", "month").alias("month"), "cluster").agg(
        F.count(F.lit(1)).alias("days"), F.countDistinct("sensor").alias("sensors")
    )


CLUSTER_COUNTS_BY_MONTH_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT set_id, CAST(date_trunc('month', day) AS DATE) AS month, cluster, count(*) AS days,
       count(DISTINCT sensor) AS sensors
FROM assigned GROUP BY 1, 2, 3
"""


def profile_outlier_days(spark: SparkSession, root: str, set_id: int = 101, k: int = 3) -> DataFrame:
    """Each sensor's ``k`` days farthest from their nearest centre of one set."""
    centres = clustering.load_centres(read_centroids(spark, root))
    assigned = clustering.assign(_valid(spark, root), {set_id: centres[set_id]})
    w = Window.partitionBy("sensor").orderBy(F.col("sq_dist").desc(), F.col("day").asc())
    return (
        assigned.withColumn("day_rank", F.row_number().over(w).cast("int"))
        .where(F.col("day_rank") <= k)
        .select("sensor", "day_rank", "day", "sq_dist")
    )


PROFILE_OUTLIER_DAYS_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT sensor, CAST(day_rank AS INTEGER) AS day_rank, day, sq_dist FROM (
    SELECT sensor, day, sq_dist,
           row_number() OVER (PARTITION BY sensor ORDER BY sq_dist DESC, day) AS day_rank
    FROM assigned WHERE set_id = 101
) WHERE day_rank <= 3
"""


def export_cluster_report(spark: SparkSession, root: str, set_id: int = 101) -> DataFrame:
    """Each valid day's cluster in one set, with its day mean."""
    centres = clustering.load_centres(read_centroids(spark, root))
    return clustering.assign(_valid(spark, root), {set_id: centres[set_id]}, keep=("sensor", "day", "day_mean")).select(
        "sensor", "day", "cluster", "day_mean"
    )


EXPORT_CLUSTER_REPORT_SQL = f"""
WITH {ASSIGNMENTS_CTE.strip()}
SELECT a.sensor, a.day, a.cluster, v.day_mean
FROM assigned a JOIN valid_days v ON v.sensor = a.sensor AND v.day = a.day
WHERE a.set_id = 101
"""


def export_cluster_report_csv(spark: SparkSession, root: str, out: str | None = None, set_id: int = 101) -> DataFrame:
    """Write the cluster report as one CSV file with a header, ordered by sensor then day.

    Returns the report read back from the written file.
    """
    out = out or job_folder(spark, "cluster_report_csv")
    report = export_cluster_report(spark, root, set_id)
    csv_io.write_report_csv(report, out, order_by=("sensor", "day"), single_file=True)
    return csv_io.read_headed_csv(spark, out, schema=report.schema)


def cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """How well each stored set's clusters are separated: every cluster's days and their mean silhouette."""
    centres = clustering.load_centres(read_centroids(spark, root))
    vectors = _valid(spark, root).select(clustering.cluster_vector().alias("vector")).persist()
    try:  # two passes read the vectors; the result has one row per cluster
        found = clustering.silhouettes(vectors, centres)
        return spark.createDataFrame(found.collect(), found.schema)
    finally:
        vectors.unpersist()


# --- fitted k-means -------------------------------------------------------------


def kmeans_centroids(spark: SparkSession, root: str, k: int = 5, max_iter: int = 20, seed: int = 2020) -> DataFrame:
    """Five k-means centres fitted to all valid days: centre, level and member count."""
    feats = clustering.kmeans_features(_valid(spark, root))
    centres, _ = clustering.fit_kmeans_on(feats, k=k, max_iter=max_iter, seed=seed)
    counts = clustering.assign_features(feats, {0: centres}).groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()
    members = {int(r["cluster"]): int(r["n"]) for r in counts}
    rows = [(cl, c, clustering.level_of(c), members.get(cl, 0)) for cl, c in centres]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, level double, members bigint")


def kmeans_k_sweep(spark: SparkSession, root: str, ks=range(2, 11), max_iter: int = 20, seed: int = 2020) -> DataFrame:
    """Clustering cost of k-means for each k, to choose the number of clusters.

    For every k the centres are fitted on the same stored features, then every
    valid day is assigned to all fitted sets in one pass and the cost recomputed
    from the final centres (the fit's own training cost lags one step behind
    when it stops at the iteration limit). One row per k: k, days, wssse,
    iterations.
    """
    feats = clustering.kmeans_features(_valid(spark, root))
    fitted, iterations = {}, {}
    for k in ks:
        fitted[int(k)], model = clustering.fit_kmeans_on(feats, k=k, max_iter=max_iter, seed=seed)
        iterations[int(k)] = int(model.summary.numIter)
    cost = clustering.clustering_cost(clustering.assign_features(feats, fitted)).collect()
    rows = sorted((int(r["set_id"]), int(r["days"]), float(r["wssse"]), iterations[int(r["set_id"])]) for r in cost)
    return spark.createDataFrame(rows, "k int, days bigint, wssse double, iterations int")


def profile_clustering(spark: SparkSession, root: str, k: int = 5, max_iter: int = 20, seed: int = 2020):
    """Fit k-means and report every valid day's cluster, distance, day mean and the cluster level.

    Returns ``(report, centres)``.
    """
    valid = _valid(spark, root)
    centres, _ = clustering.fit_kmeans(valid, k=k, max_iter=max_iter, seed=seed)
    one = {0: centres}
    report = clustering.assign(valid, one, keep=("sensor", "day", "day_mean")).select(
        "sensor", "day", "cluster", "sq_dist", "day_mean", _levels_column(one, 0).alias("level")
    )
    return report, centres


def profile_clustering_job(spark: SparkSession, root: str, out: str | None = None, k: int = 5, max_iter: int = 20, seed: int = 2020) -> DataFrame:
    """The clustering job: fit, assign, and write reports, cost and levels under ``out``.

    Writes ``report`` (the full table, Parquet), ``clusters`` (sensor, day, cluster)
    and ``clusters_with_means`` (plus the day mean) as headed CSV ordered by sensor
    and day, ``cost`` (days and the sum of squared distances) and ``levels`` (one
    headerless line per cluster). Every output is overwritten whole, so a rerun
    leaves one copy. Returns the report as written.
    """
    out = out or job_folder(spark, "profile_clustering")
    report, centres = profile_clustering(spark, root, k, max_iter, seed)
    report_path = os.path.join(out, "report")
    report.write.mode("overwrite").parquet(report_path)
    written = spark.read.parquet(report_path)
    for name, columns in {"clusters": ("sensor", "day", "cluster"), "clusters_with_means": ("sensor", "day", "cluster", "day_mean")}.items():
        csv_io.write_report_csv(written.select(*columns), os.path.join(out, name), ("sensor", "day"), single_file=False)
    written.agg(F.count(F.lit(1)).alias("days"), F.sum("sq_dist").alias("wssse")).write.mode("overwrite").parquet(
        os.path.join(out, "cost")
    )
    levels = spark.createDataFrame([(cl, clustering.level_of(c)) for cl, c in centres], "cluster int, level double")
    csv_io.write_plain_csv(levels, os.path.join(out, "levels"), single_file=True)
    return written
