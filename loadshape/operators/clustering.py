"""K-means over daily load shapes and assignment to fixed centroid sets.

A day's clustering vector is slots 1..142 (the first and last slot are left
out). Centroid sets are model parameters: a handful of 142-value vectors. They
are brought to the driver once and broadcast, so assigning
every day is a single narrow step (no join, no shuffle) that runs wherever the
day's row already is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadshape.functions import array_total, slice_slots
from loadshape.operators.chunks import in_chunks
from loadshape.session import ensure_checkpoint_dir

# Centroid values (clusters x dimensions) that are broadcast together. More sets
# than that are assigned in several passes, so no number of sets is refused.
CHUNK_VALUES = 1_000_000

Centres = Mapping[int, Sequence[tuple[int, Sequence[float]]]]


def cluster_vector(readings: Column | str = "readings", skip_first: int = 1, skip_last: int = 1) -> Column:
    """The slice of a day that k-means sees (slots 1..142 by default)."""
    return slice_slots(readings, skip_first, skip_last)


def load_centres(centroid_sets: DataFrame) -> dict[int, list[tuple[int, list[float]]]]:
    """Collect centroid sets as {set_id: [(cluster, centre), ...]} sorted by cluster."""
    rows = centroid_sets.dropDuplicates(["set_id", "cluster"]).collect()
    out: dict[int, list[tuple[int, list[float]]]] = {}
    for r in rows:
        out.setdefault(int(r["set_id"]), []).append((int(r["cluster"]), [float(v) for v in r["centroid"]]))
    return {k: sorted(v) for k, v in sorted(out.items())}


def _packed(centres: Centres) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each set's cluster numbers and its centres as a matrix."""
    return {
        int(sid): (np.array([c for c, _ in cs], dtype=np.int32), np.array([v for _, v in cs], dtype=np.float64))
        for sid, cs in centres.items()
    }


def centre_distances(x: np.ndarray, centres: np.ndarray, slack: float = 1e-6) -> np.ndarray:
    """Squared distances of every row of ``x`` to every centre that may be its nearest; infinite for the others.

    Two bounds rule centres out before their distance is worked out. Rows and centres differ at least by the difference
    of their mean levels times the root of the width. And by the triangle inequality no centre is nearer than the
    best one so far if it lies twice as far from that one as the row does. ``slack`` keeps centres that tie.
    """
    apart = np.sqrt(((centres[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    least = np.abs(x.mean(axis=1)[:, None] - centres.mean(axis=1)) * np.sqrt(x.shape[1])
    found = np.full(least.shape, np.inf)
    best = np.argmin(least, axis=1)  # the centre of the nearest level is tried first

    def measure(rows: np.ndarray, centre: int) -> None:
        off = x[rows] - centres[centre]
        found[rows, centre] = np.einsum("ij,ij->i", off, off)

    for centre in range(len(centres)):
        measure(np.flatnonzero(best == centre), centre)
    for centre in range(len(centres)):
        reach = np.sqrt(found[np.arange(len(x)), best]) * (1 + slack)
        possible = (best != centre) & (least[:, centre] <= reach) & (apart[best, centre] <= 2 * reach)
        rows = np.flatnonzero(possible & np.isinf(found[:, centre]))
        measure(rows, centre)
        nearer = rows[found[rows, centre] < found[rows, best[rows]]]
        best[nearer] = centre
    return found


def nearest_centres(x: np.ndarray, centres: np.ndarray, rel_tol: float = 1e-9, block: int = 1024):
    """Nearest centre of every row of ``x``: (index, squared distance).

    Distances are sums of exact squared differences (no norm expansion, which
    would cancel digits). Distances within ``rel_tol`` of the smallest count as
    tied and go to the lowest index. Rows are taken in blocks to bound memory.
    """
    idx, dist = np.empty(len(x), np.int64), np.empty(len(x))
    for lo in range(0, len(x), block):
        d2 = centre_distances(x[lo : lo + block], centres)
        pick = np.argmax(d2 <= d2.min(axis=1, keepdims=True) * (1 + rel_tol), axis=1)
        idx[lo : lo + block] = pick
        dist[lo : lo + block] = d2[np.arange(len(d2)), pick]
    return idx, dist


def assign(
    days: DataFrame,
    centres: Centres,
    keep: Sequence[str] = ("sensor", "day"),
    skip_first: int = 1,
    skip_last: int = 1,
    chunk_values: int = CHUNK_VALUES,
) -> DataFrame:
    """One row per (set_id, day): set_id, ``keep`` columns, cluster, sq_dist.

    The centre sets are broadcast, at most ``chunk_values`` values at a time; each Arrow
    batch of days is compared with every centre in vectorised NumPy where the
    rows already are, so assignment is a narrow step with no join and no
    shuffle. (The same distances in SQL array functions run interpreted per
    element and are several times slower.)
    """
    vectors = days.select(*keep, cluster_vector("readings", skip_first, skip_last).alias("vector"))
    return assign_vectors(vectors, centres, chunk_values)


def assign_vectors(staged: DataFrame, centres: Centres, chunk_values: int = CHUNK_VALUES) -> DataFrame:
    """``assign`` for rows whose clustering vector is in the array column ``vector``; the other columns are kept."""
    chunks = in_chunks(centres, lambda cs: sum(len(v) for _, v in cs), chunk_values)
    if len(chunks) > 1:
        return reduce(DataFrame.unionAll, [assign_vectors(staged, c, chunk_values) for c in chunks])
    vec_col = "vector"
    keep_fields = [f for f in staged.schema.fields if f.name != vec_col]
    out_schema = T.StructType(
        [T.StructField("set_id", T.LongType(), False)]
        + keep_fields
        + [T.StructField("cluster", T.IntegerType(), False), T.StructField("sq_dist", T.DoubleType(), False)]
    )
    shipped = staged.sparkSession.sparkContext.broadcast(_packed(centres))
    names = [f.name for f in keep_fields]

    def run(batches):
        sets = shipped.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[vec_col].to_numpy()).astype(np.float64)
            for sid, (labels, matrix) in sorted(sets.items()):
                pick, dist = nearest_centres(x, matrix)
                out = {"set_id": np.full(len(pdf), sid, dtype=np.int64)}
                for c in names:
                    out[c] = pdf[c].to_numpy()
                out["cluster"] = labels[pick]
                out["sq_dist"] = dist
                yield pd.DataFrame(out)

    return staged.mapInPandas(run, out_schema)


def centre_levels(centroid_sets: DataFrame) -> DataFrame:
    """Each centroid's level (sum / (values + 1), the project's reported level) and plain mean."""
    total = array_total("centroid")
    return centroid_sets.dropDuplicates(["set_id", "cluster"]).select(
        "set_id",
        "cluster",
        (total / (F.size("centroid") + 1)).alias("level"),
        (total / F.size("centroid")).alias("mean_value"),
    )


def clustering_cost(assigned: DataFrame) -> DataFrame:
    """Per set: number of days and the sum of squared distances to their nearest centre."""
    return assigned.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sq_dist").alias("wssse")
    )


CURVE_SUMS_SCHEMA = "set_id bigint, cluster int, sums array<double>"


def load_curves(days: DataFrame, centres: Centres, skip_first: int = 1, skip_last: int = 1) -> DataFrame:
    """Per (set_id, cluster) with members: the member count and the mean of every slot over the members.

    Each Arrow batch is assigned in NumPy and reduced right there to one row per
    (set, cluster): its member count followed by per-slot sums over the full days. Only
    those partial sums leave the task; Spark adds them up per (cluster, slot)
    and gathers each cluster's slots into its curve. The readings themselves are
    never shuffled or sent back from Python.
    """
    vec_col = "_vec"
    staged = days.select("readings", cluster_vector("readings", skip_first, skip_last).alias(vec_col))
    shipped = days.sparkSession.sparkContext.broadcast(_packed(centres))

    def run(batches):
        sets = shipped.value
        for pdf in batches:
            if pdf.empty:
                continue
            full = np.vstack(pdf["readings"].to_numpy()).astype(np.float64)
            x = np.vstack(pdf[vec_col].to_numpy()).astype(np.float64)
            for sid, (labels, matrix) in sorted(sets.items()):
                pick, _ = nearest_centres(x, matrix)
                rows = []
                for k in np.unique(pick):
                    members = full[pick == k]
                    rows.append((sid, int(labels[k]), [float(len(members)), *members.sum(axis=0).tolist()]))
                yield pd.DataFrame(rows, columns=["set_id", "cluster", "sums"])

    partial = staged.mapInPandas(run, CURVE_SUMS_SCHEMA)
    slot_sums = (
        partial.select("set_id", "cluster", F.posexplode("sums").alias("slot", "v"))
        .groupBy("set_id", "cluster", "slot")
        .agg(F.sum("v").alias("s"))
    )
    # one entry per slot after the member count: the list per (set, cluster) is bounded by the day's width
    totals = F.transform(F.array_sort(F.collect_list(F.struct("slot", "s"))), lambda e: e["s"])
    curves = slot_sums.groupBy("set_id", "cluster").agg(totals.alias("_t"))
    members = F.element_at("_t", 1)
    return curves.select(
        "set_id",
        "cluster",
        members.cast("bigint").alias("members"),
        F.transform(F.slice("_t", 2, F.size("_t") - 1), lambda total: total / members).alias("curve"),
    )


def kmeans_features(valid: DataFrame, skip_first: int = 1, skip_last: int = 1) -> DataFrame:
    """Every valid day's clustering vector as an ML ``features`` column, kept in the checkpoint folder.

    Fits read finished rows. They aren't cached here: a fit caches uncached rows itself, as vectors with their norms, but
    makes both anew from a cached table's columns in each of its passes, which takes several times as long.
    Only on their way to the folder they pass through the cache, which keeps small partitions from being merged: a fit's
    random start depends on them.
    """
    ensure_checkpoint_dir(valid.sparkSession)
    passing = valid.select(array_to_vector(cluster_vector("readings", skip_first, skip_last)).alias("features")).persist()
    try:
        return passing.checkpoint()
    finally:
        passing.unpersist()


def assign_features(features: DataFrame, centres: Centres) -> DataFrame:
    """The nearest centre of every row of ``kmeans_features``: set_id, cluster, sq_dist."""
    return assign_vectors(features.select(vector_to_array("features").alias("vector")), centres)


def fit_kmeans_on(features: DataFrame, k: int = 5, max_iter: int = 20, seed: int = 2020, tol: float = 1e-4):
    """Fit k-means (k-means|| start, Euclidean) on a ``features`` column.

    Returns ``(centres, model)`` where ``centres`` is [(cluster, centre)] renumbered
    by ascending level, so cluster numbers do not depend on the random start. Rows are
    compared one by one: for few centres that is faster than matrix products of blocks.
    """
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, solver="row", featuresCol="features").fit(features)
    raw = [list(map(float, c)) for c in model.clusterCenters()]
    ordered = sorted(raw, key=lambda c: (sum(c), c))
    return [(i, c) for i, c in enumerate(ordered)], model


def fit_kmeans(
    valid: DataFrame,
    k: int = 5,
    max_iter: int = 20,
    seed: int = 2020,
    skip_first: int = 1,
    skip_last: int = 1,
    tol: float = 1e-4,
):
    """Fit k-means on every valid day's cluster vector."""
    return fit_kmeans_on(kmeans_features(valid, skip_first, skip_last), k, max_iter, seed, tol)


def level_of(centre: Sequence[float]) -> float:
    """A centre's reported level: the sum of its values divided by their number plus one."""
    total = 0.0
    for v in centre:
        total += v
    return total / (len(centre) + 1)


def distance_bands(assigned: DataFrame, width: float) -> DataFrame:
    """Days per (set_id, cluster, band); band b holds distances from b to below b + 1 times ``width``."""
    band = F.floor(F.sqrt("sq_dist") / width).cast("int")
    return assigned.groupBy("set_id", "cluster", band.alias("band")).agg(F.count(F.lit(1)).alias("days"))


def cluster_spreads(vectors: DataFrame, centres: Centres) -> dict[int, dict[int, tuple[int, np.ndarray, float]]]:
    """Per set and cluster with members: their number, their mean vector and their mean squared distance to it.

    Each Arrow batch is reduced to sums of the members' offsets from the stored centre; the result is as small as the centres.
    """
    shipped = vectors.sparkSession.sparkContext.broadcast(_packed(centres))

    def add_up(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["vector"].to_numpy()).astype(np.float64)
            for sid, (labels, matrix) in shipped.value.items():
                pick, dist = nearest_centres(x, matrix)
                rows = []
                for k in np.unique(pick):
                    own = pick == k
                    off = (x[own] - matrix[k]).sum(axis=0)
                    rows.append((sid, int(labels[k]), [float(own.sum()), dist[own].sum(), *off]))
                yield pd.DataFrame(rows, columns=["set_id", "cluster", "sums"])

    parts = vectors.select("vector").mapInPandas(add_up, CURVE_SUMS_SCHEMA).select("set_id", "cluster", F.posexplode("sums").alias("place", "v"))
    totals = parts.groupBy("set_id", "cluster", "place").agg(F.sum("v").alias("v")).orderBy("place").collect()
    sums: dict[tuple[int, int], list[float]] = {}
    for r in totals:
        sums.setdefault((r["set_id"], r["cluster"]), []).append(r["v"])
    spreads: dict[int, dict[int, tuple[int, np.ndarray, float]]] = {}
    for (sid, cluster), (n, squares, *off) in sorted(sums.items()):
        shift = np.array(off) / n
        mean = np.array(dict(centres[sid])[cluster]) + shift
        spreads.setdefault(sid, {})[cluster] = (int(n), mean, max(squares / n - shift @ shift, 0.0))
    return spreads


def silhouettes(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Each cluster's days and their mean silhouette in squared Euclidean distance: set_id, cluster, days, silhouette.

    A day's mean squared distance to a cluster's members is its squared distance to their mean plus their spread, so two
    passes over the days take the place of all pairs. A day alone in its cluster, or without a second cluster, counts as 0.
    """
    spreads = cluster_spreads(vectors, centres)
    shipped = vectors.sparkSession.sparkContext.broadcast((_packed(centres), spreads))

    def score(batches):
        packed, found = shipped.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["vector"].to_numpy()).astype(np.float64)
            for sid, (labels, matrix) in packed.items():
                own = labels[nearest_centres(x, matrix)[0]]
                inside, outside = np.zeros(len(x)), np.full(len(x), np.inf)
                alone = np.zeros(len(x), bool)
                for cluster, (n, mean, spread) in found[sid].items():
                    off = x - mean
                    apart = np.einsum("ij,ij->i", off, off) + spread
                    member = own == cluster
                    inside[member] = apart[member] * n / max(n - 1, 1)  # a day isn't one of its own neighbours
                    alone |= member & (n == 1)
                    outside = np.where(member, outside, np.minimum(outside, apart))
                most = np.maximum(inside, outside)
                defined = ~alone & np.isfinite(outside) & (most > 0)
                value = np.where(defined, np.where(defined, outside - inside, 0) / np.where(defined, most, 1), 0.0)
                by_cluster = pd.DataFrame({"cluster": own, "value": value}).groupby("cluster")["value"].agg(["size", "sum"])
                yield by_cluster.reset_index().assign(set_id=sid)[["set_id", "cluster", "size", "sum"]]

    parts = vectors.select("vector").mapInPandas(score, "set_id bigint, cluster int, size bigint, sum double")
    return parts.groupBy("set_id", "cluster").agg(F.sum("size").alias("days"), (F.sum("sum") / F.sum("size")).alias("silhouette"))
