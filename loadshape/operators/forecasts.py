"""Forecasts against actuals: latest issues, pairing by key, error metrics.

A model may re-issue a forecast for the same (sensor, day); its word is the row
issued last (ties to the larger forecast_id). Forecasts are matched to actuals
by (sensor, day) only, never by row position. The actual of a day is its
next-day label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.functions import is_complete

FORECAST_KEYS = ("model", "sensor", "day")


def _issue_order():
    """Issue order: later issued_at wins, ties to the larger forecast_id."""
    return F.struct(F.col("issued_at"), F.col("forecast_id"))


def forecast_keys(forecasts: DataFrame) -> DataFrame:
    """Per (model, sensor, day): issue count and the latest issued prediction (may be null)."""
    return forecasts.groupBy(*FORECAST_KEYS).agg(
        F.count(F.lit(1)).alias("issues"),
        F.max_by("prediction", _issue_order()).alias("prediction"),
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest non-null forecast per (model, sensor, day)."""
    return (
        forecasts.groupBy(*FORECAST_KEYS)
        .agg(F.max_by("prediction", _issue_order()).alias("prediction"))
        .where(F.col("prediction").isNotNull())
    )


def attach_actuals(latest: DataFrame, labelled: DataFrame) -> DataFrame:
    """Inner-join forecasts to next-day labels on (sensor, day): model, sensor, day, prediction, actual."""
    actuals = labelled.select("sensor", "day", F.col("label").alias("actual"))
    return latest.join(actuals, ["sensor", "day"], "inner").select(
        "model", "sensor", "day", "prediction", "actual"
    )


def with_persistence(latest: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every forecast of a labelled day and the yardstick's: model, sensor, day, prediction, actual.

    A day's forecasts (one per model) are gathered first, so the labelled days are computed and joined once.
    """
    per_day = latest.groupBy("sensor", "day").agg(F.collect_list(F.struct("model", "prediction")).alias("_given"))
    yardstick = F.array(F.struct(F.lit("persistence").alias("model"), F.col("day_mean").alias("prediction")))
    given = F.when(F.col("_given").isNull(), yardstick).otherwise(F.concat(yardstick, "_given"))
    joined = labelled.select("sensor", "day", "day_mean", F.col("label").alias("actual")).join(per_day, ["sensor", "day"], "left")
    return joined.select("sensor", "day", "actual", F.inline(given)).select("model", "sensor", "day", "prediction", "actual")


def error_metrics(pairs: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """n, MAE, MSE and RMSE of prediction - actual per group, in one aggregation."""
    e = F.col("prediction") - F.col("actual")
    return (
        pairs.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(e)).alias("mae"),
            F.avg(e * e).alias("mse"),
        )
        .withColumn("rmse", F.sqrt("mse"))
    )


def persistence_pairs(labelled: DataFrame) -> DataFrame:
    """The yardstick forecast: tomorrow's mean equals today's."""
    return labelled.select(
        F.lit("persistence").alias("model"),
        "sensor",
        "day",
        F.col("day_mean").alias("prediction"),
        F.col("label").alias("actual"),
    )


def leaderboard(by_sensor: DataFrame) -> DataFrame:
    """Per sensor the model with the lowest RMSE (ties: lower MAE, then smaller name)."""
    w = Window.partitionBy("sensor")
    ranked = w.orderBy(F.col("rmse").asc(), F.col("mae").asc(), F.col("model").asc())
    return (
        by_sensor.withColumn("_rank", F.row_number().over(ranked))
        .withColumn("n_models", F.count(F.lit(1)).over(w))
        .where(F.col("_rank") == 1)
        .select(
            "sensor",
            F.col("model").alias("best_model"),
            F.col("rmse").alias("best_rmse"),
            F.col("n").alias("best_n"),
            "n_models",
        )
    )


def reissue_audit(forecasts: DataFrame) -> DataFrame:
    """Forecast keys issued more than once, with first and last value and time."""
    return (
        forecasts.groupBy(*FORECAST_KEYS)
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.min_by("prediction", _issue_order()).alias("first_prediction"),
            F.max_by("prediction", _issue_order()).alias("last_prediction"),
            F.min("issued_at").alias("first_issued"),
            F.max("issued_at").alias("last_issued"),
        )
        .where(F.col("issues") >= 2)
    )


def coverage(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Per model: rows, keys, re-issued keys, null latest values, orphans and scorable keys.

    ``days`` holds every delivered (sensor, day) once, with has_actual: whether the day
    has a next-day label. Orphans are forecast keys outside it. Scored keys have a
    non-null latest value and an actual.
    """
    flagged = forecast_keys(forecasts).join(days.select("sensor", "day", "has_actual"), ["sensor", "day"], "left")
    return flagged.groupBy("model").agg(
        F.sum("issues").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("issues") >= 2, 1)).alias("reissued"),
        F.count(F.when(F.col("prediction").isNull(), 1)).alias("null_latest"),
        F.count(F.when(F.col("has_actual").isNull(), 1)).alias("orphans"),
        F.count(F.when(F.col("prediction").isNotNull() & F.col("has_actual"), 1)).alias("scored"),
    )


def residual_quantiles(pairs: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quantiles of |prediction - actual| per model.

    ``percentile_approx`` keeps a mergeable sketch per model (built map-side), with
    rank error at most n / accuracy.
    """
    e = F.abs(F.col("prediction") - F.col("actual"))
    q = F.percentile_approx(e, list(probs), accuracy)
    return pairs.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model", "n", *[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probs)]
    )


def side_by_side(forecasts: DataFrame, models: dict[str, str]) -> DataFrame:
    """Latest forecasts of several models as columns, one row per (sensor, day) that all of them cover.

    ``models`` maps a model name to its output column. One aggregation keyed by
    (sensor, day) picks every model's latest issue (an ordering that is null for
    other models' rows is skipped by ``max_by``); keys where any model's latest
    value is missing or null are dropped.
    """
    m = F.col("model")
    chosen = forecasts.where(m.isin(*models))
    cols = [F.max_by("prediction", F.when(m == name, _issue_order())).alias(out) for name, out in models.items()]
    keep = None
    for out in models.values():
        cond = F.col(out).isNotNull()
        keep = cond if keep is None else keep & cond
    return chosen.groupBy("sensor", "day").agg(*cols).where(keep)


def compare_models(forecasts: DataFrame, labelled: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Two models' latest forecasts side by side per (sensor, day), with the actual when known."""
    paired = side_by_side(forecasts, {model_a: "prediction_a", model_b: "prediction_b"})
    actuals = labelled.select("sensor", "day", F.col("label").alias("actual"))
    return paired.join(actuals, ["sensor", "day"], "left").select(
        "sensor", "day", "prediction_a", "prediction_b", "actual"
    )


def stale_forecasts(forecasts: DataFrame, profiles: DataFrame, slices: int = 16) -> DataFrame:
    """Latest forecasts whose day's valid readings arrived ('arrived') or changed ('revised') after they were issued.

    Deliveries are reduced to their time and a 128-bit fingerprint of their readings before they are shuffled. A day that
    is resent very often is spread over ``slices`` tasks; each sends one row per forecast to the comparison.
    """
    latest = forecasts.groupBy(*FORECAST_KEYS).agg(F.max(_issue_order()).alias("_last"))
    asked = latest.select(*FORECAST_KEYS, "_last.*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"))
    whole = is_complete("readings")
    content = F.struct(
        whole.alias("whole"), F.when(whole, F.xxhash64("readings")).alias("a"), F.when(whole, F.xxhash64(F.lit("b"), "readings")).alias("b")
    )
    sent = profiles.select(
        "sensor", "day", "received_at", content.alias("content"), F.pmod(F.xxhash64("received_at"), F.lit(slices)).cast("int").alias("_slice")
    )
    known_at = F.when(F.col("received_at") <= F.col("issued_at"), F.col("received_at"))
    compared = (
        asked.join(sent, ["sensor", "day", "_slice"])
        .groupBy(*FORECAST_KEYS, "forecast_id", "issued_at")
        .agg(
            F.max("received_at").alias("received_at"),
            F.max_by("content", "received_at").alias("current"),
            F.max_by("content", known_at).alias("known"),
        )
    )
    reason = F.when(F.col("known").isNull(), "arrived").when(~F.col("known").eqNullSafe(F.col("current")), "revised")
    return (
        compared.where("current.whole")
        .select(*FORECAST_KEYS, "forecast_id", "issued_at", "received_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
