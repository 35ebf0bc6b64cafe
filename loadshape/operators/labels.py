"""Next-day targets, label strata, the 70/30 split and repeated CV folds.

All windows here are partitioned by sensor. After the (sensor, day) dedupe a
sensor holds at most one row per calendar day, so a window partition is bounded
by the calendar span, not by how often a sensor resends. Windows partitioned by
(sensor, x) reuse the sensor hash partitioning, so the chain label -> stratum ->
split -> folds costs one shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _by_sensor() -> Window:
    return Window.partitionBy("sensor").orderBy("day")


def next_day_labels(valid: DataFrame) -> DataFrame:
    """Label each valid day with the day mean of the sensor's next later valid day.

    Input: valid days (sensor, day, day_mean, ...). Output keeps the input columns
    and adds next_day, today_mean and label; a sensor's last valid day gets no row.
    The next day is the nearest later valid day whatever the gap.
    """
    return (
        valid.withColumn("next_day", F.lead("day").over(_by_sensor()))
        .withColumn("label", F.lead("day_mean").over(_by_sensor()))
        .withColumn("today_mean", F.col("day_mean"))
        .where(F.col("next_day").isNotNull())
    )


def next_calendar_day_labels(valid: DataFrame) -> DataFrame:
    """Label a valid day d only when d + 1 is valid too; gaps never bridge."""
    return next_day_labels(valid).where(F.col("next_day") == F.date_add("day", 1))


def label_scale(labelled: DataFrame, by: tuple[str, ...] = ("sensor",)) -> DataFrame:
    """Largest label per group and the scale dividing targets (1 unless above 0)."""
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.max("label").alias("max_label"),
    ).withColumn("scale", F.when(F.col("max_label") > 0, F.col("max_label")).otherwise(F.lit(1.0)))


def quartile_strata(labelled: DataFrame, bins: int = 4) -> DataFrame:
    """Cut each sensor's labels at its quantile breaks into strata 0..bins-1.

    Breaks are the exact 1/bins, 2/bins, ... quantiles interpolated between order
    statistics; equal breaks collapse and a break equal to the smallest label is
    dropped. A label's stratum counts the breaks strictly below it, so a label on
    a break goes to the lower stratum.
    """
    probs = [i / bins for i in range(1, bins)]
    w = Window.partitionBy("sensor")
    breaks = F.array_distinct(F.percentile(F.col("label"), probs).over(w))
    lowest = F.min("label").over(w)
    kept = F.filter(breaks, lambda b: b > lowest)
    stratum = F.size(F.filter(kept, lambda b: b < F.col("label")))
    return labelled.withColumn("stratum", stratum.cast("int"))


def _seeded_rank_key(seed: int, *parts: Column) -> Column:
    """A hash of the seed and row keys: a repeatable order that favours no input order."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def stratified_split(strata: DataFrame, p: float = 0.7, seed: int = 2020) -> DataFrame:
    """Mark exactly ceil(p * n) rows of every (sensor, stratum) as 'train', the rest 'test'.

    Which rows is decided by a seeded hash of (sensor, day), so the split does not
    depend on partitioning or input order.
    """
    frac = Fraction(str(p)).limit_denominator(10**9)
    num, den = frac.numerator, frac.denominator
    grp = Window.partitionBy("sensor", "stratum")
    ordered = grp.orderBy("_h", "day")
    out = (
        strata.withColumn("_h", _seeded_rank_key(seed, F.col("sensor"), F.col("day")))
        .withColumn("_n", F.count(F.lit(1)).over(grp))
        .withColumn("_r", F.row_number().over(ordered))
        # ceil(n * num / den) in integers: doubles would give ceil(100 * 0.55) = 56
        .withColumn("_quota", F.expr(f"cast((_n * {num} + {den - 1}) div {den} as bigint)"))
    )
    return out.withColumn("split", F.when(F.col("_r") <= F.col("_quota"), "train").otherwise("test")).drop(
        "_h", "_n", "_r", "_quota"
    )


def holdout(df: DataFrame, train: DataFrame, keys: tuple[str, ...] = ("sensor", "day")) -> DataFrame:
    """Rows of ``df`` that are not in ``train`` (a left anti-join on the keys)."""
    return df.join(train.select(*keys), list(keys), "left_anti")


def repeated_folds(train: DataFrame, k: int = 10, repeats: int = 5, seed: int = 2020) -> DataFrame:
    """Assign training rows to k folds, ``repeats`` times, stratified by (sensor, stratum).

    Within a (sensor, stratum, repeat) rows are ranked by a seeded hash; the fold
    is (rank + a per-group offset) mod k, so fold sizes in a group differ by at
    most one and the offset spreads the remainders of different groups.
    """
    rep = train.withColumn("repeat_no", F.explode(F.sequence(F.lit(1), F.lit(repeats)))).withColumn(
        "repeat_no", F.col("repeat_no").cast("int")
    )
    grp = Window.partitionBy("sensor", "stratum", "repeat_no").orderBy("_h", "day")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("repeat_no"), F.col("sensor"), F.col("stratum")), F.lit(k))
    return (
        rep.withColumn("_h", _seeded_rank_key(seed, F.col("repeat_no"), F.col("sensor"), F.col("day")))
        .withColumn("_r", F.row_number().over(grp) - 1)
        .withColumn("fold", (((F.col("_r") + offset) % F.lit(k)) + 1).cast("int"))
        .drop("_h", "_r")
    )
