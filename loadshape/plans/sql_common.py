"""SQL building blocks shared by the DuckDB SQL of several queries (DuckDB dialect)."""

# Current delivery per sensor-day, valid days and their day mean (slots 1..143).
VALID_DAYS_CTE = """
current_rows AS (
    SELECT sensor, day, readings, received_at
    FROM (
        SELECT sensor, day, readings, received_at,
               row_number() OVER (PARTITION BY sensor, day ORDER BY received_at DESC) AS rn
        FROM day_profiles
    ) WHERE rn = 1
),
valid_days AS (
    SELECT sensor, day, readings,
           list_sum(readings[2:144]) / 143.0 AS day_mean
    FROM current_rows
    WHERE len(readings) = 144 AND list_count(readings) = 144
)"""

# Next-day labels over valid days: nearest later valid day of the same sensor.
LABELS_CTE = VALID_DAYS_CTE + """,
labelled AS (
    SELECT * FROM (
        SELECT sensor, day, readings, day_mean,
               lead(day) OVER (PARTITION BY sensor ORDER BY day) AS next_day,
               lead(day_mean) OVER (PARTITION BY sensor ORDER BY day) AS label
        FROM valid_days
    ) WHERE next_day IS NOT NULL
)"""

# Latest forecast per (model, sensor, day), ties to the larger forecast_id.
LATEST_FORECASTS_CTE = """
latest_forecasts AS (
    SELECT model, sensor, day, prediction FROM (
        SELECT model, sensor, day, prediction,
               row_number() OVER (PARTITION BY model, sensor, day
                                  ORDER BY issued_at DESC, forecast_id DESC) AS rn
        FROM model_forecasts
    ) WHERE rn = 1 AND prediction IS NOT NULL
)"""

PAIRS_CTE = LABELS_CTE + "," + LATEST_FORECASTS_CTE + """,
pairs AS (
    SELECT f.model, f.sensor, f.day, f.prediction, l.label AS actual
    FROM latest_forecasts f JOIN labelled l ON f.sensor = l.sensor AND f.day = l.day
)"""
