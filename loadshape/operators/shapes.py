"""Load-shape summaries of valid days: statistics, peaks, outages, roll-ups, gaps.

Per-day work is expressed with array functions on the day's row (no explode, no
shuffle). Calendar roll-ups are aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape import SLOTS
from loadshape.functions import array_total


def daily_stats(valid: DataFrame) -> DataFrame:
    """min, max, mean and sample standard deviation of all 144 readings of each day."""
    r = F.col("readings")
    mean = array_total(r) / F.size(r)
    out = valid.select("sensor", "day", "readings", mean.alias("mean_value"))
    sq = F.aggregate(r, F.lit(0.0), lambda acc, x: acc + (x - F.col("mean_value")) * (x - F.col("mean_value")))
    return out.select(
        "sensor",
        "day",
        F.array_min(r).alias("min_value"),
        F.array_max(r).alias("max_value"),
        "mean_value",
        F.sqrt(sq / (F.size(r) - 1)).alias("stddev"),
    )


def load_factors(valid: DataFrame) -> DataFrame:
    """Each day's load factor: mean reading over peak reading (null when the peak is not above 0)."""
    r = F.col("readings")
    peak = F.array_max(r)
    mean = array_total(r) / F.size(r)
    return valid.select(
        "sensor",
        "day",
        mean.alias("mean_value"),
        peak.alias("peak_value"),
        F.when(peak > 0, mean / peak).alias("load_factor"),
    )


def peak_slots(valid: DataFrame) -> DataFrame:
    """Each day's largest reading, the lowest slot holding it, and its smallest reading."""
    r = F.col("readings")
    peak = F.array_max(r)
    return valid.select(
        "sensor",
        "day",
        (F.array_position(r, peak) - 1).cast("int").alias("peak_slot"),
        peak.alias("peak_value"),
        F.array_min(r).alias("min_value"),
    )


def hourly_rollup(valid: DataFrame, per_hour: int = 6) -> DataFrame:
    """24 hourly totals (sums of six ten-minute slots) and the day's total."""
    r = F.col("readings")
    hours = SLOTS // per_hour
    hourly = F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)),
        lambda h: F.aggregate(F.slice(r, h * per_hour + 1, per_hour), F.lit(0.0), lambda acc, x: acc + x),
    )
    return valid.select("sensor", "day", hourly.alias("hourly"), array_total(r).alias("day_total"))


def outage_runs(valid: DataFrame, min_len: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_len`` consecutive zero readings within a day.

    Run starts are slots holding a zero after a non-zero (or at slot 0); a run's
    length is the distance to the next non-zero slot. All of it is array work on
    the day's own row, so runs never cross midnight and nothing is shuffled.
    """
    r = F.col("readings")
    zero = F.transform(r, lambda x: F.when(x == 0.0, F.lit(1)).otherwise(F.lit(0)))
    idx = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    with_flags = valid.select("sensor", "day", zero.alias("_z"))
    z = F.col("_z")
    starts = F.filter(
        idx,
        lambda i: (F.element_at(z, i + 1) == 1) & ((i == 0) | (F.element_at(z, F.greatest(i, F.lit(1))) == 0)),
    )
    runs = F.transform(
        starts,
        lambda s: F.struct(
            s.alias("start_slot"),
            F.when(
                F.array_position(F.slice(z, s + 1, F.lit(SLOTS) - s), 0) > 0,
                F.array_position(F.slice(z, s + 1, F.lit(SLOTS) - s), 0) - 1,
            )
            .otherwise(F.lit(SLOTS) - s)
            .alias("run_length"),
        ),
    )
    kept = F.filter(runs, lambda x: x["run_length"] >= min_len)
    return with_flags.select("sensor", "day", F.inline(kept)).select(
        "sensor", "day", F.col("start_slot").cast("int"), F.col("run_length").cast("int")
    )


def monthly_totals(valid: DataFrame) -> DataFrame:
    """Per sensor and calendar month: valid days, total consumption, mean day total."""
    return (
        valid.select("sensor", F.trunc("day", "month").alias("month"), array_total("readings").alias("_t"))
        .groupBy("sensor", "month")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("_t").alias("total"))
        .withColumn("mean_day_total", F.col("total") / F.col("days"))
    )


def weekday_means(valid: DataFrame) -> DataFrame:
    """Per sensor and ISO weekday (1 = Monday): valid days and the mean of their day means."""
    return (
        valid.select("sensor", (F.weekday("day") + 1).cast("int").alias("weekday"), "day_mean")
        .groupBy("sensor", "weekday")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("day_mean").alias("mean_day_mean"))
    )


def missing_day_runs(valid: DataFrame) -> DataFrame:
    """Runs of calendar days with no valid profile between a sensor's first and last valid day."""
    w = Window.partitionBy("sensor").orderBy("day")
    prev = valid.select("sensor", "day", F.lag("day").over(w).alias("_prev"))
    gaps = prev.where(F.datediff("day", "_prev") > 1)
    return gaps.select(
        "sensor",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "_prev") - 1).cast("int").alias("gap_days"),
    )


def slot_percentiles(valid: DataFrame, probs=(0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every slot's readings over all valid days.

    One row per (day, slot) feeds a per-slot quantile sketch; sketches are built
    map-side and merged, so the 144 slot keys never gather raw readings.
    Rank error is at most 1/accuracy of n.
    """
    cells = valid.select(F.posexplode("readings").alias("slot", "value"))
    q = F.percentile_approx("value", list(probs), accuracy)
    return (
        cells.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            F.col("slot").cast("int").alias("slot"),
            "n",
            *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)],
        )
    )


NEAREST_REL_TOL = 1e-9
BLOCK_DAYS = 128
CANDIDATE_SCHEMA = "sensor string, day date, cand_day date, distance double"


def _block_pair_candidates(pdf: pd.DataFrame) -> pd.DataFrame:
    """Nearest other day for every day of one block pair of one sensor.

    The group holds the days of calendar blocks ``a`` and ``b`` (a <= b) of one
    sensor; each day is compared with the days of the other block (and, when
    a == b, with the others of its own block). For every day, the candidates
    within the relative tolerance of its smallest distance are returned, so the
    final pick over all block pairs can apply the same tie rule; of days at exactly
    the same distance only the earliest, so equal days give one row each.
    """
    a, b = int(pdf["_a"].iloc[0]), int(pdf["_b"].iloc[0])
    pdf = pdf.drop_duplicates(["day"]).sort_values("day").reset_index(drop=True)
    x = np.vstack(pdf["readings"].to_numpy()).astype(np.float64)
    days = pdf["day"].to_numpy()
    blocks = pdf["_block"].to_numpy()
    out_rows = {"day": [], "cand_day": [], "distance": []}
    for side, other in ((a, b), (b, a)) if a != b else ((a, a),):
        rows = np.flatnonzero(blocks == side)
        cols = np.flatnonzero(blocks == other)
        if len(rows) == 0 or len(cols) == 0:
            continue
        diff = x[rows][:, None, :] - x[cols][None, :, :]
        d2 = np.einsum("ijk,ijk->ij", diff, diff)
        if side == other:
            d2[np.arange(len(rows)), np.arange(len(rows))] = np.inf
        best = d2.min(axis=1)
        for i, r in enumerate(rows):
            if not np.isfinite(best[i]):
                continue
            tied = np.flatnonzero(d2[i] <= best[i] + abs(best[i]) * NEAREST_REL_TOL)
            for j in tied[np.unique(d2[i, tied], return_index=True)[1]]:
                out_rows["day"].append(days[r])
                out_rows["cand_day"].append(days[cols[j]])
                out_rows["distance"].append(float(np.sqrt(d2[i, j])))
    out = pd.DataFrame(out_rows)
    out.insert(0, "sensor", pdf["sensor"].iloc[0])
    if out.empty:
        out = pd.DataFrame(
            {"sensor": pdf["sensor"].iloc[0:0], "day": pdf["day"].iloc[0:0], "cand_day": pdf["day"].iloc[0:0], "distance": np.array([], dtype=np.float64)}
        )
    return out


def nearest_days(valid: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """For every valid day, the most similar other valid day of the same sensor (Euclidean, all slots).

    A sensor's days are cut into calendar blocks of ``block_days``; every pair of
    the sensor's blocks is one group (at most two blocks of days), scored in
    NumPy without emitting row pairs. Each day thus meets every other day of its
    sensor in exactly one group, however long the sensor's history; the best
    candidates of all groups are then reduced per day: the smallest distance,
    ties within 1e-9 relative to the earlier day.
    """
    days = valid.select(
        "sensor", "day", "readings", F.floor(F.datediff("day", F.lit("1970-01-01")) / block_days).cast("long").alias("_block")
    )
    blocks = days.select("sensor", "_block").distinct()
    pairs = (
        blocks.alias("p")
        .join(blocks.alias("q"), "sensor")
        .where(F.col("p._block") <= F.col("q._block"))
        .select("sensor", F.col("p._block").alias("_a"), F.col("q._block").alias("_b"))
    )
    left = days.join(pairs.withColumn("_block", F.col("_a")), ["sensor", "_block"])
    right = days.join(pairs.where(F.col("_a") != F.col("_b")).withColumn("_block", F.col("_b")), ["sensor", "_block"])
    cols = ["sensor", "day", "readings", "_block", "_a", "_b"]
    cands = left.select(*cols).unionByName(right.select(*cols)).groupBy("sensor", "_a", "_b").applyInPandas(_block_pair_candidates, CANDIDATE_SCHEMA)
    per_day = Window.partitionBy("sensor", "day")
    best = F.min("distance").over(per_day)
    return (
        cands.withColumn("_best", best)
        .where(F.col("distance") <= F.col("_best") + F.abs(F.col("_best")) * F.lit(NEAREST_REL_TOL))
        .groupBy("sensor", "day")
        .agg(F.min_by(F.struct("cand_day", "distance"), F.col("cand_day")).alias("_w"))
        .select("sensor", "day", F.col("_w.cand_day").alias("nearest_day"), F.col("_w.distance").alias("distance"))
    )
