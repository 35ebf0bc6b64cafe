"""Forecast scoring on hand-made rows: key matching, metrics, latest issue, leaderboard ties."""

import datetime as dt
import math

from loadshape.operators import forecasts

D = dt.date


def test_metrics_by_hand(spark):
    pairs = spark.createDataFrame(
        [("m", "S", D(2024, 1, i + 1), float(p), float(a)) for i, (a, p) in enumerate([(1, 2), (2, 2), (3, 1), (4, 5)])],
        "model string, sensor string, day date, prediction double, actual double",
    )
    r = forecasts.error_metrics(pairs).first()
    assert (r.n, r.mae, r.mse) == (4, 1.0, 1.5) and math.isclose(r.rmse, 1.224744871391589)


def test_pairs_match_by_key_not_position(spark):
    labelled = spark.createDataFrame(
        [("S", D(2024, 1, d), float(10 * d)) for d in (1, 2, 3, 4)], "sensor string, day date, label double"
    )
    # Forecasts in shuffled order, one key missing, one key without an actual.
    latest = spark.createDataFrame(
        [("m", "S", D(2024, 1, 3), 31.0), ("m", "S", D(2024, 1, 1), 11.0), ("m", "S", D(2024, 1, 4), 41.0), ("m", "S", D(2024, 1, 9), 99.0)],
        "model string, sensor string, day date, prediction double",
    )
    got = sorted((r.day.day, r.prediction, r.actual) for r in forecasts.attach_actuals(latest, labelled).collect())
    assert got == [(1, 11.0, 10.0), (3, 31.0, 30.0), (4, 41.0, 40.0)]


def test_latest_issue_wins_and_null_latest_drops(spark):
    t = dt.datetime
    rows = [
        (1, "m", "S", D(2024, 1, 1), 1.0, t(2024, 1, 2, 6)),
        (2, "m", "S", D(2024, 1, 1), 2.0, t(2024, 1, 2, 9)),
        (3, "m", "S", D(2024, 1, 1), 3.0, t(2024, 1, 2, 9)),
        (4, "m", "S", D(2024, 1, 2), 5.0, t(2024, 1, 3, 6)),
        (5, "m", "S", D(2024, 1, 2), None, t(2024, 1, 3, 7)),
    ]
    df = spark.createDataFrame(rows, "forecast_id bigint, model string, sensor string, day date, prediction double, issued_at timestamp")
    latest = {r.day.day: r.prediction for r in forecasts.latest_forecasts(df).collect()}
    assert latest == {1: 3.0}
    audit = {r.day.day: (r.issues, r.first_prediction, r.last_prediction) for r in forecasts.reissue_audit(df).collect()}
    assert audit == {1: (3, 1.0, 3.0), 2: (2, 5.0, None)}


def test_leaderboard_ties(spark):
    m = spark.createDataFrame(
        [("b", "S", 3, 1.0, 2.0, 1.0), ("a", "S", 3, 1.0, 2.0, 1.0), ("c", "S", 3, 0.5, 2.0, 1.0), ("a", "T", 2, 1.0, 1.0, 1.0)],
        "model string, sensor string, n bigint, mae double, mse double, rmse double",
    )
    got = {r.sensor: (r.best_model, r.n_models) for r in forecasts.leaderboard(m).collect()}
    assert got == {"S": ("c", 3), "T": ("a", 1)}


def test_side_by_side_many_models(spark):
    t = dt.datetime(2024, 1, 2)
    rows = [
        (1, "a", "S", D(2024, 1, 1), 1.0, t),
        (2, "b", "S", D(2024, 1, 1), 2.0, t),
        (3, "c", "S", D(2024, 1, 1), 3.0, t),
        (4, "a", "S", D(2024, 1, 2), 4.0, t),
        (5, "b", "S", D(2024, 1, 2), None, t),
    ]
    df = spark.createDataFrame(rows, "forecast_id bigint, model string, sensor string, day date, prediction double, issued_at timestamp")
    got = [tuple(r) for r in forecasts.side_by_side(df, {"a": "pa", "b": "pb", "c": "pc"}).collect()]
    assert got == [("S", D(2024, 1, 1), 1.0, 2.0, 3.0)]
