"""Queries over daily profiles: current rows, valid days, labels and load-shape reports.

Each public function takes (spark, root) and returns a DataFrame whose columns are
the report's columns. The ``*_SQL`` constants state the same result in DuckDB SQL
over the same tables; the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.functions import slot_mean
from loadshape.operators import deliveries, labels, shapes
from loadshape.plans.sql_common import LABELS_CTE, VALID_DAYS_CTE
from loadshape.session import job_folder
from loadshape.sources import csv_io
from loadshape.sources.keyed_table import KeyedTable
from loadshape.sources.tables import read_profiles


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.valid_days(read_profiles(spark, root))


def _day_means(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.valid_day_means(read_profiles(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return labels.next_day_labels(_day_means(spark, root))


# --- current rows and delivery audits -------------------------------------------------


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One current row per sensor-day: latest delivery, its validity and delivery count."""
    return deliveries.current_profiles(read_profiles(spark, root)).select(
        "sensor", "day", "readings", "received_at", "deliveries", "valid"
    )


CURRENT_PROFILES_SQL = """
SELECT sensor, day, readings, received_at, deliveries,
       coalesce(len(readings) = 144 AND list_count(readings) = 144, false) AS valid
FROM (
    SELECT sensor, day, readings, received_at,
           count(*) OVER (PARTITION BY sensor, day) AS deliveries,
           row_number() OVER (PARTITION BY sensor, day ORDER BY received_at DESC) AS rn
    FROM day_profiles
) WHERE rn = 1
"""


def current_profiles_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the current row of every sensor-day into the profile table keyed by (sensor, day).

    Among stored versions the row received last wins (then the newest version),
    so an older delivery never replaces a newer one. Returns the table's current view.
    """
    store = store or job_folder(spark, "current_profiles")
    table = KeyedTable(spark, store, ("sensor", "day"))
    table.upsert_changes(current_profiles(spark, root), order=("received_at", "version"))
    return table.current(order=("received_at", "version")).select(
        "sensor", "day", "readings", "received_at", "deliveries", "valid"
    )


def profile_counts_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: deliveries, distinct days, valid days, first and last day."""
    return deliveries.profile_counts(read_profiles(spark, root))


PROFILE_COUNTS_BY_SENSOR_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT p.sensor, count(*) AS n_rows, count(DISTINCT p.day) AS days,
       coalesce(max(v.n), 0) AS valid_days, min(p.day) AS first_day, max(p.day) AS last_day
FROM day_profiles p
LEFT JOIN (SELECT sensor, count(*) AS n FROM valid_days GROUP BY sensor) v ON v.sensor = p.sensor
GROUP BY p.sensor
"""


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: how many deliveries came 48 hours or more after the day began, and the worst delay."""
    return deliveries.late_deliveries(read_profiles(spark, root))


LATE_DELIVERY_REPORT_SQL = """
SELECT sensor, count(*) AS deliveries,
       count(*) FILTER (WHERE delay_hours >= 48) AS late,
       (count(*) FILTER (WHERE delay_hours >= 48)) / count(*) AS late_share,
       max(delay_hours) AS max_delay_hours
FROM (SELECT sensor, epoch_us(received_at - CAST(day AS TIMESTAMP)) / 3600000000.0 AS delay_hours
      FROM day_profiles)
GROUP BY sensor
"""


def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-days delivered more than once, with how many distinct versions arrived."""
    return deliveries.duplicate_audit(read_profiles(spark, root))


DUPLICATE_DELIVERY_AUDIT_SQL = """
SELECT sensor, day, count(*) AS deliveries,
       count(DISTINCT readings) + max(CASE WHEN readings IS NULL THEN 1 ELSE 0 END) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT readings) + max(CASE WHEN readings IS NULL THEN 1 ELSE 0 END) > 1 AS changed
FROM day_profiles GROUP BY sensor, day HAVING count(*) >= 2
"""


def profile_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Status of each sensor-day's current delivery (ok, missing, ragged, gaps) with odd-value counts."""
    return deliveries.profile_quality(read_profiles(spark, root))


PROFILE_QUALITY_FLAGS_SQL = """
WITH cur AS (
    SELECT sensor, day, readings FROM (
        SELECT sensor, day, readings,
               row_number() OVER (PARTITION BY sensor, day ORDER BY received_at DESC) AS rn
        FROM day_profiles) WHERE rn = 1
)
SELECT sensor, day, CAST(len(readings) AS INTEGER) AS n_slots,
       CAST(coalesce(len(readings) - list_count(readings), 0) AS INTEGER) AS n_null,
       CAST(coalesce(len(list_filter(readings, lambda x: x = 0)), 0) AS INTEGER) AS n_zero,
       CAST(coalesce(len(list_filter(readings, lambda x: x < 0)), 0) AS INTEGER) AS n_negative,
       CASE WHEN readings IS NULL THEN 'missing'
            WHEN len(readings) <> 144 THEN 'ragged'
            WHEN len(readings) - list_count(readings) > 0 THEN 'gaps'
            ELSE 'ok' END AS status
FROM cur
"""


def approx_distinct_sensors_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: exact deliveries and an estimate of distinct sensors (1% standard error)."""
    return deliveries.distinct_sensors_per_day(read_profiles(spark, root))


# --- valid days and day means -------------------------------------------------------


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day's mean over slots 1..143 and its plain 144-slot mean."""
    return _valid(spark, root).select(
        "sensor", "day", "day_mean", slot_mean("readings", skip_first=0).alias("full_mean")
    )


DAILY_MEAN_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, day_mean, list_sum(readings) / 144.0 AS full_mean FROM valid_days
"""


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """min, max, mean and sample standard deviation of every valid day's readings."""
    return shapes.daily_stats(_valid(spark, root))


DAILY_STATS_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, list_min(readings) AS min_value, list_max(readings) AS max_value,
       list_avg(readings) AS mean_value, list_stddev_samp(readings) AS stddev
FROM valid_days
"""


def sensor_substring_filter(spark: SparkSession, root: str, text: str = "DG0000000") -> DataFrame:
    """Valid days of every sensor whose id contains ``text``, with their day mean."""
    return deliveries.match_sensor(_day_means(spark, root), text).select("sensor", "day", "day_mean")


SENSOR_SUBSTRING_FILTER_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, day_mean FROM valid_days WHERE contains(sensor, 'DG0000000')
"""


def sensor_exact_filter(spark: SparkSession, root: str, sensor: str = "GW00000000") -> DataFrame:
    """One sensor's valid days (exact id) with their readings."""
    return deliveries.select_sensor(_valid(spark, root), sensor).select("sensor", "day", "readings")


SENSOR_EXACT_FILTER_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, readings FROM valid_days WHERE sensor = 'GW00000000'
"""


def sensor_day_index(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day's position among its sensor's valid days, from 0 in date order."""
    return deliveries.with_row_index(_day_means(spark, root).select("sensor", "day"))


SENSOR_DAY_INDEX_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, row_number() OVER (PARTITION BY sensor ORDER BY day) - 1 AS row_index FROM valid_days
"""


def first_profile_rows(spark: SparkSession, root: str, n: int = 400) -> DataFrame:
    """The first ``n`` valid days in (sensor, day) order with their day mean."""
    return deliveries.first_rows(_day_means(spark, root).select("sensor", "day", "day_mean"), n)


FIRST_PROFILE_ROWS_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, day_mean FROM valid_days ORDER BY sensor COLLATE "C", day LIMIT 400
"""


def peak_slot_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day's peak slot and value, and its minimum."""
    return shapes.peak_slots(_valid(spark, root))


PEAK_SLOT_PER_DAY_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, CAST(list_position(readings, list_max(readings)) - 1 AS INTEGER) AS peak_slot,
       list_max(readings) AS peak_value, list_min(readings) AS min_value
FROM valid_days
"""


def daily_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day's mean, peak and load factor (mean / peak), a flatness measure of the load shape."""
    return shapes.load_factors(_valid(spark, root))


DAILY_LOAD_FACTOR_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day, list_sum(readings) / 144.0 AS mean_value, list_max(readings) AS peak_value,
       CASE WHEN list_max(readings) > 0 THEN (list_sum(readings) / 144.0) / list_max(readings) END AS load_factor
FROM valid_days
"""


def hourly_profile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day's 24 hourly totals and its day total."""
    return shapes.hourly_rollup(_valid(spark, root))


HOURLY_PROFILE_ROLLUP_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, day,
       list_transform(range(0, 24), lambda h: list_sum(readings[h * 6 + 1 : h * 6 + 6])) AS hourly,
       list_sum(readings) AS day_total
FROM valid_days
"""


def monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's valid days, total and mean day total per calendar month."""
    return shapes.monthly_totals(_valid(spark, root))


MONTHLY_CONSUMPTION_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       sum(list_sum(readings)) AS total, sum(list_sum(readings)) / count(*) AS mean_day_total
FROM valid_days GROUP BY 1, 2
"""


def weekday_profile_means(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's mean day mean per ISO weekday (1 = Monday)."""
    return shapes.weekday_means(_day_means(spark, root))


WEEKDAY_PROFILE_MEANS_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS days, avg(day_mean) AS mean_day_mean
FROM valid_days GROUP BY 1, 2
"""


def missing_days_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without a valid profile inside each sensor's reporting period."""
    return shapes.missing_day_runs(_day_means(spark, root))


MISSING_DAYS_REPORT_SQL = f"""
WITH {VALID_DAYS_CTE.strip()}
SELECT sensor, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM (SELECT sensor, day, lag(day) OVER (PARTITION BY sensor ORDER BY day) AS prev FROM valid_days)
WHERE day - prev > 1
"""


def outage_runs(spark: SparkSession, root: str, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive zero readings within a valid day."""
    return shapes.outage_runs(_valid(spark, root), min_len)


OUTAGE_RUNS_SQL = f"""
WITH {VALID_DAYS_CTE.strip()},
cells AS (
    SELECT sensor, day, s AS slot, readings[s + 1] = 0 AS z
    FROM valid_days, range(0, 144) t(s)
),
marked AS (
    SELECT *, slot - row_number() OVER (PARTITION BY sensor, day ORDER BY slot) AS grp
    FROM cells WHERE z
)
SELECT sensor, day, CAST(min(slot) AS INTEGER) AS start_slot, CAST(count(*) AS INTEGER) AS run_length
FROM marked GROUP BY sensor, day, grp HAVING count(*) >= 3
"""


def approx_slot_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile reading of every slot over all valid days."""
    return shapes.slot_percentiles(_valid(spark, root))


def nearest_profile_days(spark: SparkSession, root: str) -> DataFrame:
    """For every valid day, the closest other valid day of the same sensor."""
    return shapes.nearest_days(_valid(spark, root))


# --- next-day labels -------------------------------------------------------------


def next_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day labelled with the day mean of its sensor's next valid day."""
    return _labelled(spark, root).select("sensor", "day", "next_day", "today_mean", "label")


NEXT_DAY_LABELS_SQL = f"""
WITH {LABELS_CTE.strip()}
SELECT sensor, day, next_day, day_mean AS today_mean, label FROM labelled
"""


def next_day_labels_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Labels only where the next calendar day is valid too."""
    return labels.next_calendar_day_labels(_day_means(spark, root)).select("sensor", "day", "label")


NEXT_DAY_LABELS_CALENDAR_SQL = f"""
WITH {LABELS_CTE.strip()}
SELECT sensor, day, label FROM labelled WHERE next_day = day + 1
"""


def label_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's label count, largest label and target scale."""
    return labels.label_scale(_labelled(spark, root))


LABEL_SCALE_SQL = f"""
WITH {LABELS_CTE.strip()}
SELECT sensor, count(*) AS n_labels, max(label) AS max_label,
       CASE WHEN max(label) > 0 THEN max(label) ELSE 1.0 END AS scale
FROM labelled GROUP BY sensor
"""


def label_quartile_strata(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled day's stratum among its sensor's label quartiles."""
    return labels.quartile_strata(_labelled(spark, root)).select("sensor", "day", "label", "stratum")


LABEL_QUARTILE_STRATA_SQL = f"""
WITH {LABELS_CTE.strip()},
brk AS (
    SELECT sensor, min(label) AS lo,
           list_distinct(quantile_cont(label, [0.25, 0.5, 0.75])) AS b
    FROM labelled GROUP BY sensor
)
SELECT l.sensor, l.day, l.label,
       CAST(len(list_filter(list_filter(brk.b, lambda x: x > brk.lo), lambda x: x < l.label)) AS INTEGER) AS stratum
FROM labelled l JOIN brk USING (sensor)
"""


def stratified_split(spark: SparkSession, root: str, p: float = 0.7, seed: int = 2020) -> DataFrame:
    """70/30 split of each (sensor, label stratum), exact counts, seeded and repeatable."""
    strata = labels.quartile_strata(_labelled(spark, root))
    return labels.stratified_split(strata, p, seed).select("sensor", "day", "stratum", "split")


def stratified_split_job(spark: SparkSession, root: str, out: str | None = None, p: float = 0.7, seed: int = 2020) -> DataFrame:
    """Write the training and test sets (headed CSV, leading row number) and return the split.

    ``train`` and ``test`` hold sensor, day, stratum, the 144 readings and the
    label, numbered from 1 in (sensor, day) order.
    """
    out = out or job_folder(spark, "stratified_split")
    strata = labels.quartile_strata(labels.next_day_labels(_valid(spark, root)))
    split = labels.stratified_split(strata, p, seed).persist()
    try:
        cols = ("sensor", "day", "stratum", "readings", "label")
        for name in ("train", "test"):
            part = split.where(F.col("split") == name).select(*cols)
            csv_io.write_indexed_csv(part, os.path.join(out, name), order_by=("sensor", "day"), widths={"readings": 144})
    finally:
        split.unpersist()
    back = [
        csv_io.read_headed_csv(spark, os.path.join(out, name), schema="row_id bigint, sensor string, day date, stratum int")
        .select("sensor", "day", "stratum", F.lit(name).alias("split"))
        for name in ("train", "test")
    ]
    return back[0].unionByName(back[1])


def repeated_cv_folds(spark: SparkSession, root: str, k: int = 10, repeats: int = 5, seed: int = 2020) -> DataFrame:
    """Ten stratified folds of the training rows, five times over."""
    strata = labels.quartile_strata(_labelled(spark, root))
    train = labels.stratified_split(strata, 0.7, seed).where(F.col("split") == "train")
    return labels.repeated_folds(train, k, repeats, seed).select("sensor", "day", "repeat_no", "fold")


def late_data_label_changes(spark: SparkSession, root: str, wait_hours: int = 48, rel_tol: float = 1e-9) -> DataFrame:
    """Labels that differ between the data on hand ``wait_hours`` after each day and all data."""
    prof = read_profiles(spark, root)
    deadline = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(wait_hours))
    on_time = labels.next_day_labels(
        deliveries.valid_day_means(prof.where(F.col("received_at").cast("timestamp_ntz") < deadline))
    ).select("sensor", "day", F.col("label").alias("on_time_label"))
    final = labels.next_day_labels(deliveries.valid_day_means(prof)).select(
        "sensor", "day", F.col("label").alias("final_label")
    )
    both = on_time.join(final, ["sensor", "day"], "full_outer")
    a, b = F.col("on_time_label"), F.col("final_label")
    same = a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    return both.where(~same).select("sensor", "day", "on_time_label", "final_label")


def meter_handovers(spark: SparkSession, root: str) -> DataFrame:
    """Every replaced meter beside its replacement: the gap between them and the level on both sides."""
    return deliveries.meter_handovers(deliveries.valid_day_means(read_profiles(spark, root)))


METER_HANDOVERS_SQL = f"""
WITH {VALID_DAYS_CTE.strip()},
numbered AS (
    SELECT sensor, day, day_mean,
           row_number() OVER (PARTITION BY sensor ORDER BY day) AS from_start,
           row_number() OVER (PARTITION BY sensor ORDER BY day DESC) AS from_end
    FROM valid_days
),
ends AS (
    SELECT sensor, min(day) AS first_day, max(day) AS last_day,
           avg(day_mean) FILTER (WHERE from_start <= 7) AS first_mean, avg(day_mean) FILTER (WHERE from_end <= 7) AS last_mean
    FROM numbered GROUP BY sensor
)
SELECT o.sensor, r.sensor AS replacement, o.last_day, r.first_day, CAST(r.first_day - o.last_day - 1 AS INTEGER) AS gap_days,
       o.last_mean AS old_mean, r.first_mean AS new_mean
FROM ends o JOIN ends r ON r.sensor = o.sensor || 'R'
"""
