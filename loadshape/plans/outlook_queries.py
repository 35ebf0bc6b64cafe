"""Jobs that look ahead from every sensor's last day: own forests, load curves, and ranges around forecasts.

Each job writes the valid or labelled days it works on once, under its output folder, so that the passes of a fit read
finished rows.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadshape.operators import day_curves, deliveries, forecast_ranges, forest, labels, own_forests
from loadshape.session import job_folder
from loadshape.sources.tables import read_profiles


def _written(rows: DataFrame, out: str, name: str) -> DataFrame:
    path = os.path.join(out, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _split(valid: DataFrame, p: float, seed: int) -> DataFrame:
    return labels.stratified_split(labels.quartile_strata(labels.next_day_labels(valid)), p, seed)


def sensor_forest_job(
    spark: SparkSession, root: str, out: str | None = None, num_trees: int = 100, max_depth: int = 5, p: float = 0.7, seed: int = 2020
) -> DataFrame:
    """Does a sensor gain from a forest of its own? Test errors of its own forest, the shared one and persistence.

    Writes the forecasts of both splits under ``out`` (``predictions``: label, today_mean, shared, own).
    """
    out = out or job_folder(spark, "sensor_forests")
    rows = _written(_split(deliveries.valid_days(read_profiles(spark, root)), p, seed), out, "split")
    model = forest.fit_forest(rows.where(F.col("split") == "train"), num_trees, max_depth, seed=seed)
    scored = model.transform(rows.withColumn("features", array_to_vector("readings"))).select(
        "sensor", "day", "split", "readings", "label", "today_mean", F.col("prediction").alias("shared")
    )
    written = _written(own_forests.fit_own_forests(scored, num_trees, max_depth, seed), out, "predictions")
    test = F.col("split") == "test"

    def rmse(forecast: str) -> F.Column:
        off = F.col(forecast) - F.col("label")
        return F.sqrt(F.avg(F.when(test, off * off)))

    return written.groupBy("sensor").agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        rmse("own").alias("own_rmse"),
        rmse("shared").alias("shared_rmse"),
        rmse("today_mean").alias("persistence_rmse"),
    )


def day_ahead_curve_job(spark: SparkSession, root: str, out: str | None = None, p: float = 0.7, seed: int = 2020) -> DataFrame:
    """Every valid day's forecast of the whole load curve of its sensor's next day.

    Learned from 'train' rows. A sensor's last valid day has the split 'next': its next day hasn't come.
    """
    out = out or job_folder(spark, "day_ahead_curves")
    valid = _written(deliveries.valid_days(read_profiles(spark, root)), out, "valid_days")
    target = F.lead("readings").over(Window.partitionBy("sensor").orderBy("day"))
    known = _split(valid.withColumn("target", target), p, seed).select("sensor", "day", "split", "readings", "target")
    last = valid.groupBy("sensor").agg(F.max_by(F.struct("day", "readings"), "day").alias("last"))
    no_target = F.lit(None).cast("array<double>").alias("target")
    rows = known.unionByName(last.select("sensor", "last.day", F.lit("next").alias("split"), "last.readings", no_target))
    staged = _written(day_curves.with_usual_day(rows), out, "usual_days")
    return day_curves.forecast_curves(staged, day_curves.lasting_shares(staged))


def forecast_range_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    share: float = 0.9,
    folds: int = 5,
    num_trees: int = 100,
    max_depth: int = 5,
    p: float = 0.7,
    seed: int = 2020,
) -> DataFrame:
    """Test rows with the forest's forecast, a range that should hold the actual in ``share`` of cases, and the actual.

    The ranges come from training rows forecast by forests of the other ``folds``. Writes under ``out`` the forecast and
    range of each sensor's next day, which hasn't come yet (``next_day``), and the share of actuals inside (``coverage``).
    """
    out = out or job_folder(spark, "forecast_ranges")
    settings = {"num_trees": num_trees, "max_depth": max_depth, "seed": seed}
    valid = _written(deliveries.valid_days(read_profiles(spark, root)), out, "valid_days")
    rows = _written(_split(valid, p, seed), out, "split")
    train = rows.where(F.col("split") == "train")
    in_folds = _written(labels.repeated_folds(train, folds, 1, seed), out, "folds")
    ranges = forecast_ranges.learn_ranges(forecast_ranges.held_out_forecasts(in_folds, os.path.join(out, "held_out"), **settings), share)
    model = forest.fit_forest(train, **settings)

    def forecast(days: DataFrame) -> DataFrame:
        return ranges.add(model.transform(days.withColumn("features", array_to_vector("readings"))))

    last = valid.groupBy("sensor").agg(F.max_by(F.struct("day", "readings"), "day").alias("last")).select("sensor", "last.*")
    _written(forecast(last).select("sensor", "day", "prediction", "low", "high"), out, "next_day")
    tested = forecast(rows.where(F.col("split") == "test")).select("sensor", "day", "prediction", "low", "high", "label")
    written = _written(tested, out, "test_ranges")
    inside = F.col("label").between(F.col("low"), F.col("high")).cast("double")
    _written(written.agg(F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage")), out, "coverage")
    return written
