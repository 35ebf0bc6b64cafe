"""Upload ingestion: raw CSV lines to typed profiles, the quarantine, and the supervised table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.functions import number_text, slot_mean, split_label
from loadshape.operators import labels
from loadshape.sources import csv_io, profile_lines
from loadshape.sources.keyed_table import KeyedTable
from loadshape.session import job_folder
from loadshape.sources.tables import read_profile_lines

# Cleaned, classified upload lines in DuckDB SQL (reason is null for a valid line).
PARSED_LINES_CTE = r"""
cleaned AS (
    SELECT line_id, file_name, line_no,
           list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ','),
                          lambda x: trim(x)) AS f0
    FROM profile_lines
),
fields AS (
    SELECT *, CASE WHEN len(f0) > 1 AND f0[len(f0)] = '' THEN f0[1:len(f0) - 1] ELSE f0 END AS f FROM cleaned
),
typed AS (
    SELECT line_id, file_name, line_no, f[1] AS sensor,
           CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN len(f) > 2 THEN f[3:] ELSE [] END AS raw
    FROM fields
    WHERE NOT (len(f) = 1 AND f[1] = '') AND f[1] <> 'sensor'
),
parsed AS (
    SELECT *, CASE WHEN sensor = '' THEN 'no_sensor'
                   WHEN day IS NULL THEN 'bad_date'
                   WHEN len(raw) <> 144 THEN 'ragged'
                   WHEN NOT list_bool_and(list_transform(raw, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))
                        THEN 'bad_number' END AS reason
    FROM typed
)"""


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return profile_lines.parse_lines(read_profile_lines(spark, root))


def ingest_profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed profiles from the upload lines: one row per (sensor, day), later files winning."""
    return profile_lines.accepted_profiles(_parsed(spark, root))


INGEST_PROFILE_LINES_SQL = f"""
WITH {PARSED_LINES_CTE.strip()}
SELECT sensor, day, readings, file_name, line_no FROM (
    SELECT sensor, day, list_transform(raw, lambda x: CAST(x AS DOUBLE)) AS readings, file_name, line_no,
           row_number() OVER (PARTITION BY sensor, day ORDER BY file_name COLLATE "C" DESC, line_no DESC) AS rn
    FROM parsed WHERE reason IS NULL
) WHERE rn = 1
"""


def bad_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected upload line with the first check it failed."""
    return profile_lines.quarantined(_parsed(spark, root)).select("line_id", "file_name", "line_no", "reason")


BAD_LINE_QUARANTINE_SQL = f"""
WITH {PARSED_LINES_CTE.strip()}
SELECT line_id, file_name, line_no, reason FROM parsed WHERE reason IS NOT NULL
"""


def ingest_profile_lines_job(
    spark: SparkSession, root: str, store: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Parse the uploads, upsert accepted days into the profile store, write the quarantine.

    The store is keyed by (sensor, day); among all versions the line with the
    largest (file_name, line_no) wins, so ingesting the same files again leaves
    the current profiles unchanged. Returns the current store.
    """
    store = store or job_folder(spark, "profile_store")
    quarantine = quarantine or job_folder(spark, "upload_quarantine")
    parsed = _parsed(spark, root)
    accepted = profile_lines.accepted_profiles(parsed)
    table = KeyedTable(spark, store, ("sensor", "day"))
    table.upsert_changes(accepted, order=("file_name", "line_no"))
    profile_lines.quarantined(parsed).write.mode("overwrite").parquet(quarantine)
    return table.current(order=("file_name", "line_no")).select("sensor", "day", "readings", "file_name", "line_no")


def supervised_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted upload days labelled with the mean (slots 1..143) of the sensor's next later date."""
    accepted = profile_lines.accepted_profiles(_parsed(spark, root))
    with_mean = accepted.select("sensor", "day", "readings", slot_mean("readings").alias("day_mean"))
    return labels.next_day_labels(with_mean).select("sensor", "day", "readings", "label")


NEXT_DAY_DATASET_SQL = f"""
WITH {PARSED_LINES_CTE.strip()},
accepted AS (
    SELECT sensor, day, readings FROM (
        SELECT sensor, day, list_transform(raw, lambda x: CAST(x AS DOUBLE)) AS readings,
               row_number() OVER (PARTITION BY sensor, day ORDER BY file_name COLLATE "C" DESC, line_no DESC) AS rn
        FROM parsed WHERE reason IS NULL
    ) WHERE rn = 1
)
SELECT sensor, day, readings, label FROM (
    SELECT sensor, day, readings,
           lead(list_sum(readings[2:144]) / 143.0) OVER (PARTITION BY sensor ORDER BY day) AS label
    FROM accepted
) WHERE label IS NOT NULL
"""


def supervised_line(rows: DataFrame, sep: str = ", ") -> DataFrame:
    """sensor, day and the hand-off text line: sensor, date, 144 readings, label."""
    readings_text = F.array_join(F.transform("readings", lambda x: number_text(x)), sep)
    line = F.concat_ws(
        sep, F.col("sensor"), F.date_format("day", "yyyy-MM-dd"), readings_text, number_text(F.col("label"))
    )
    return rows.select("sensor", "day", line.alias("line"))


def next_day_dataset_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the upload lines, quarantine bad ones and write the supervised table.

    Writes ``quarantine`` (rejected lines, text and reason) and ``supervised``
    (headerless CSV text: sensor, date, 144 readings, label), each overwritten
    whole so a rerun leaves exactly one copy. Returns the supervised rows read
    back from the written text with an explicit schema.
    """
    out = out or job_folder(spark, "next_day_dataset")
    parsed = _parsed(spark, root)
    profile_lines.quarantined(parsed).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    rows = supervised_rows(spark, root)
    target = os.path.join(out, "supervised")
    supervised_line(rows, sep=",").select("line").write.mode("overwrite").text(target)
    return read_supervised_text(spark, target)


def read_supervised_text(spark: SparkSession, path: str, width: int = 144) -> DataFrame:
    """Read supervised CSV text back: sensor, day, readings (``width`` values), label."""
    parts = F.transform(F.split(F.col("value"), ","), lambda x: F.trim(x))
    return spark.read.schema("value string").text(path).select(
        F.element_at(parts, 1).alias("sensor"),
        F.to_date(F.element_at(parts, 2), "yyyy-MM-dd").alias("day"),
        F.transform(F.slice(parts, 3, width), lambda x: x.cast("double")).alias("readings"),
        F.element_at(parts, width + 3).cast("double").alias("label"),
    )


def export_supervised_csv(spark: SparkSession, root: str) -> DataFrame:
    """The labelled valid days of the profile table as hand-off lines joined by ', '."""
    from loadshape.operators import deliveries
    from loadshape.sources.tables import read_profiles

    rows = labels.next_day_labels(deliveries.valid_days(read_profiles(spark, root)))
    return supervised_line(rows, sep=", ")


def export_supervised_csv_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the hand-off lines as a folder of headerless text files; return them as read back.

    Returns sensor, day and line, taken from the written text (schema given, no
    inference), so every returned row is one that reached the files.
    """
    out = out or job_folder(spark, "supervised_export")
    export_supervised_csv(spark, root).select("line").write.mode("overwrite").text(out)
    lines = spark.read.schema("value string").text(out)
    parts = F.split(F.col("value"), ", ")
    return lines.select(
        F.element_at(parts, 1).alias("sensor"),
        F.to_date(F.element_at(parts, 2), "yyyy-MM-dd").alias("day"),
        F.col("value").alias("line"),
    )


def bad_line_quarantine_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every rejected line with its text and reason to the quarantine table; return its ids and reasons."""
    out = out or job_folder(spark, "upload_quarantine")
    profile_lines.quarantined(_parsed(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("line_id", "file_name", "line_no", "reason")


def load_upload_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a folder of uploaded text files; returns one receipt per file.

    One pass over the text writes every line under ``out`` by outcome: ``outcome=profile`` holds
    the typed daily profiles, ``outcome=quarantine`` the rejected lines with file, text and reason,
    ``outcome=skipped`` blank and header lines. A receipt counts the file's valid and rejected lines
    (repeats each time) and, over its valid lines, sensors and first and last day. Lines are
    counted per (file, sensor) first, so one huge file is spread over many tasks.
    """
    out = out or job_folder(spark, "upload_folder")
    parsed = profile_lines.read_profile_text(spark, folder, keep_skipped=True)
    outcome = F.when(F.col("reason").isNull(), "profile").when(F.col("reason") == "skipped", "skipped").otherwise("quarantine")
    parsed.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    valid = F.col("outcome") == "profile"
    per_sensor = spark.read.parquet(out).groupBy("file_name", F.when(valid, F.col("sensor")).alias("sensor")).agg(
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("outcome") == "quarantine").alias("rejected"),
        F.min(F.when(valid, F.col("day"))).alias("first"),
        F.max(F.when(valid, F.col("day"))).alias("last"),
    )
    return per_sensor.groupBy("file_name").agg(
        F.sum("valid").alias("valid_lines"),
        F.sum("rejected").alias("rejected_lines"),
        F.count("sensor").alias("sensors"),
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
    )


def import_supervised_csv(spark: SparkSession, folder: str, width: int = 144) -> DataFrame:
    """Read hand-off files of labelled days back as sensor, day, features and label, ready for training."""
    numbers = [f"v{i}" for i in range(width + 1)]
    rows = csv_io.read_plain_csv(spark, folder, "sensor string, day date, " + ", ".join(f"{v} double" for v in numbers))
    features, label = split_label(F.array(*numbers))
    return rows.select("sensor", "day", features.alias("features"), label.alias("label"))
