"""From raw deliveries to one current row per sensor-day.

A (sensor, day) can be delivered many times: exact resends, and revisions that
arrive later. The current row is the one received last. Everything downstream
works on *valid days*: current rows holding exactly 144 non-null readings.

All reductions here are hash/sort aggregations keyed by (sensor, day), which
Spark pre-aggregates map-side: a key resent millions of times leaves each map
task as one partial row, so a hot group of copies never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape import SLOTS
from loadshape.functions import is_complete, slot_mean

KEYS = ("sensor", "day")


def current_profiles(profiles: DataFrame, width: int = SLOTS) -> DataFrame:
    """One row per (sensor, day) that occurs: the latest delivery wins.

    Columns: sensor, day, readings, received_at, deliveries, valid. Rows with equal
    (sensor, day, received_at) are copies, so ties cannot disagree.
    """
    return (
        profiles.groupBy(*KEYS)
        .agg(
            F.max_by("readings", "received_at").alias("readings"),
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .withColumn("valid", is_complete("readings", width))
    )


def valid_days(profiles: DataFrame, skip_first: int = 1, width: int = SLOTS) -> DataFrame:
    """Valid days with their day mean: sensor, day, readings, day_mean.

    ``day_mean`` is the mean of slots ``skip_first``..143; the default leaves slot 0
    out, which is the project's definition of a day's mean.
    """
    cur = profiles.groupBy(*KEYS).agg(F.max_by("readings", "received_at").alias("readings"))
    return cur.where(is_complete("readings", width)).select(
        "sensor", "day", "readings", slot_mean("readings", skip_first).alias("day_mean")
    )


def valid_day_means(profiles: DataFrame, skip_first: int = 1, width: int = SLOTS) -> DataFrame:
    """Valid days with their day mean only: sensor, day, day_mean.

    Each delivery is reduced to its mean and whether it is whole before rows are
    shuffled, so the shuffle moves two numbers a delivery, not its readings.
    """
    whole = is_complete("readings", width)
    sized = profiles.select(*KEYS, "received_at", whole.alias("whole"), F.when(whole, slot_mean("readings", skip_first)).alias("day_mean"))
    latest = F.max_by(F.struct("whole", "day_mean"), "received_at").alias("_w")
    return sized.groupBy(*KEYS).agg(latest).where("_w.whole").select(*KEYS, "_w.day_mean")


def label_presence(profiles: DataFrame, width: int = SLOTS) -> DataFrame:
    """Every delivered (sensor, day) with has_actual: it is valid and its sensor has a later valid day."""
    sized = profiles.select(*KEYS, "received_at", is_complete("readings", width).alias("whole"))
    days = sized.groupBy(*KEYS).agg(F.coalesce(F.max_by("whole", "received_at"), F.lit(False)).alias("valid"))
    last_valid = F.max(F.when(F.col("valid"), F.col("day"))).over(Window.partitionBy("sensor"))
    has_actual = F.coalesce(F.col("valid") & (F.col("day") < last_valid), F.lit(False))
    return days.select(*KEYS, has_actual.alias("has_actual"))


def match_sensor(df: DataFrame, text: str, col: str = "sensor") -> DataFrame:
    """Rows whose sensor id contains ``text`` (case-sensitive substring)."""
    return df.where(F.col(col).contains(text))


def select_sensor(df: DataFrame, sensor: str, col: str = "sensor") -> DataFrame:
    """Rows of exactly one sensor id."""
    return df.where(F.col(col) == F.lit(sensor))


def with_row_index(df: DataFrame, order_by: str = "day", by: tuple[str, ...] = ("sensor",), start: int = 0) -> DataFrame:
    """Number rows within each ``by`` group in ``order_by`` order, from ``start``."""
    w = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumn("row_index", (F.row_number().over(w) - 1 + start).cast("bigint"))


def first_rows(df: DataFrame, n: int, order_by: tuple[str, ...] = KEYS) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def profile_quality(profiles: DataFrame) -> DataFrame:
    """Flag the current delivery of every sensor-day and count odd elements."""
    cur = profiles.groupBy(*KEYS).agg(F.max_by("readings", "received_at").alias("readings"))
    r = F.col("readings")
    n_slots = F.size(r)
    n_null = F.coalesce(F.size(F.filter(r, lambda x: x.isNull())), F.lit(0))
    n_zero = F.coalesce(F.size(F.filter(r, lambda x: x == 0.0)), F.lit(0))
    n_neg = F.coalesce(F.size(F.filter(r, lambda x: x < 0.0)), F.lit(0))
    status = (
        F.when(r.isNull(), "missing")
        .when(n_slots != SLOTS, "ragged")
        .when(n_null > 0, "gaps")
        .otherwise("ok")
    )
    return cur.select(
        "sensor",
        "day",
        n_slots.cast("int").alias("n_slots"),
        n_null.cast("int").alias("n_null"),
        n_zero.cast("int").alias("n_zero"),
        n_neg.cast("int").alias("n_negative"),
        status.alias("status"),
    )


def profile_counts(profiles: DataFrame) -> DataFrame:
    """Per sensor: rows, distinct days, valid days, first and last day."""
    per_day = current_profiles(profiles)
    return per_day.groupBy("sensor").agg(
        F.sum("deliveries").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def late_deliveries(profiles: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per sensor: deliveries, late deliveries (>= ``late_hours`` after the day's midnight)."""
    delay = F.expr(
        "timestampdiff(MICROSECOND, cast(day AS timestamp_ntz), cast(received_at AS timestamp_ntz))"
    ) / F.lit(3_600_000_000.0)
    rows = profiles.select("sensor", delay.alias("delay_hours"))
    return rows.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("delay_hours") >= late_hours, 1)).alias("late"),
        (F.count(F.when(F.col("delay_hours") >= late_hours, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def duplicate_audit(profiles: DataFrame) -> DataFrame:
    """Sensor-days delivered more than once, with the number of distinct versions.

    A null ``readings`` is a version of its own; arrays compare element by element.
    """
    return (
        profiles.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (
                F.countDistinct("readings")
                + F.max(F.when(F.col("readings").isNull(), 1).otherwise(0))
            ).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") >= 2)
        .withColumn("versions", F.col("versions").cast("bigint"))
        .withColumn("changed", F.col("versions") > 1)
    )


def distinct_sensors_per_day(profiles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact delivery count and a HyperLogLog++ estimate of distinct sensors."""
    return profiles.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("sensor", rsd=rsd).cast("bigint").alias("sensors"),
    )


def meter_handovers(day_means: DataFrame, n: int = 7, suffix: str = "R") -> DataFrame:
    """Each replaced sensor beside its replacement, whose id is the sensor's followed by ``suffix``.

    Compares the mean level of the old sensor's last ``n`` valid days with that of the replacement's first ``n``. Every
    sensor is reduced to its two ends first, and meets its partner in an aggregation by the old id.
    """
    by_sensor = Window.partitionBy("sensor")
    numbered = day_means.select(
        "*",
        F.row_number().over(by_sensor.orderBy("day")).alias("from_start"),
        F.row_number().over(by_sensor.orderBy(F.desc("day"))).alias("from_end"),
    )
    ends = numbered.groupBy("sensor").agg(
        F.struct(F.max("day").alias("day"), F.avg(F.when(F.col("from_end") <= n, F.col("day_mean"))).alias("mean")).alias("last"),
        F.struct(F.min("day").alias("day"), F.avg(F.when(F.col("from_start") <= n, F.col("day_mean"))).alias("mean")).alias("first"),
    )
    # a sensor takes part as the old one and, if its id ends in the suffix, as the new one of a shorter id
    as_old = F.struct(F.col("sensor").alias("old"), F.col("last").alias("last"), F.lit(None).cast(ends.schema["first"].dataType).alias("first"))
    old_id = F.expr(f"left(sensor, length(sensor) - {len(suffix)})")
    as_new = F.struct(old_id.alias("old"), F.lit(None).cast(ends.schema["last"].dataType).alias("last"), F.col("first").alias("first"))
    roles = F.when(F.col("sensor").endswith(suffix), F.array(as_old, as_new)).otherwise(F.array(as_old))
    pairs = ends.select(F.inline(roles)).groupBy("old").agg(F.max("last").alias("last"), F.max("first").alias("first"))
    return pairs.where(F.col("last").isNotNull() & F.col("first").isNotNull()).select(
        F.col("old").alias("sensor"),
        F.concat("old", F.lit(suffix)).alias("replacement"),
        F.col("last.day").alias("last_day"),
        F.col("first.day").alias("first_day"),
        (F.datediff("first.day", "last.day") - 1).alias("gap_days"),
        F.col("last.mean").alias("old_mean"),
        F.col("first.mean").alias("new_mean"),
    )
