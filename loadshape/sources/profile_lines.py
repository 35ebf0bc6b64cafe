"""Parse uploaded CSV lines (``sensor,date,m0..m143``) into typed daily profiles.

Uploads are dirty: byte-order marks, ``\\r`` line ends, ", " separators, repeated
headers, trailing separators, blank lines, non-numeric readings and ragged rows.
Cleaning and validation are column expressions over the line text; every
rejected line keeps its id and the first check it failed, so it can be fixed and
resent. Nothing is collected: lines are parsed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape import SLOTS

# A plain decimal reading: optional sign, digits, optional fraction (12, -0.5, 3.250).
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HEADER_FIRST_FIELD = "sensor"
WHITE = " \t\n\x0b\f\r"
REASONS = ("no_sensor", "bad_date", "ragged", "bad_number")


def clean_fields(line: Column) -> Column:
    """Split a line into trimmed fields after removing a trailing CR and a leading BOM.

    One empty last field (a trailing separator) is dropped.
    """
    text = F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")
    fields = F.transform(F.split(text, ","), lambda f: F.btrim(f, F.lit(WHITE)))
    n = F.size(fields)
    return F.when((n > 1) & (F.element_at(fields, -1) == ""), F.slice(fields, 1, n - 1)).otherwise(fields)


def parse_lines(lines: DataFrame, width: int = SLOTS, keep_skipped: bool = False) -> DataFrame:
    """Classify every non-blank, non-header line.

    Output: line_id, file_name, line_no, line, sensor, day, readings, reason;
    ``reason`` is null for a valid line, else the first failing check among
    'no_sensor', 'bad_date', 'ragged' and 'bad_number'. Blank and header lines are
    dropped here, being neither data nor errors; ``keep_skipped`` keeps them, with
    the reason 'skipped'.
    """
    fields = clean_fields(F.col("line"))
    staged = lines.select("line_id", "file_name", "line_no", "line", fields.alias("_f"))
    f = F.col("_f")
    first = F.element_at(f, 1)
    blank = F.btrim(F.regexp_replace("line", "^\ufeff", ""), F.lit(WHITE)) == ""
    header = first == HEADER_FIRST_FIELD
    skipped = F.coalesce(blank | header, F.lit(True))
    date_text = F.when(F.size(f) >= 2, F.element_at(f, 2))
    day = F.when(date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    raw = F.when(F.size(f) > 2, F.slice(f, 3, F.size(f) - 2)).otherwise(F.array().cast("array<string>"))
    # one anchored pattern over the joined readings instead of one match per reading
    number = PLAIN_NUMBER.strip("^$")
    all_numbers = F.array_join(raw, ",").rlike(f"^{number}(,{number})*$")
    reason = (
        F.when(skipped, "skipped")
        .when(first == "", "no_sensor")
        .when(day.isNull(), "bad_date")
        .when(F.size(raw) != width, "ragged")
        .when(~all_numbers, "bad_number")
    )
    parsed = (staged if keep_skipped else staged.where(~skipped)).select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        first.alias("sensor"),
        day.alias("day"),
        raw.alias("_raw"),
        reason.alias("reason"),
    )
    readings = F.when(F.col("reason").isNull(), F.transform("_raw", lambda x: x.cast("double")))
    return parsed.withColumn("readings", readings).drop("_raw")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def accepted_profiles(parsed: DataFrame) -> DataFrame:
    """One row per (sensor, day) with a valid line: the line with the largest (file_name, line_no) wins.

    The reduction is an aggregation keyed by (sensor, day), pre-aggregated
    map-side, so a day repeated across many files never gathers its copies.
    """
    order = F.struct(F.col("file_name"), F.col("line_no"))
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy("sensor", "day")
        .agg(F.max_by(F.struct("readings", "file_name", "line_no"), order).alias("_w"))
        .select("sensor", "day", "_w.readings", "_w.file_name", "_w.line_no")
    )


def drop_header_lines(lines: DataFrame, header: str | None = None, col: str = "value") -> DataFrame:
    """Remove header lines: every line equal to ``header`` (after CR/BOM cleaning).

    With no header given, a line is a header when its first field is 'sensor'.
    Headerless input loses nothing: a data line never equals the header.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(col), "\r$", ""), "^\ufeff", "")
    if header is not None:
        return lines.where(text != F.lit(header))
    return lines.where(F.element_at(F.transform(F.split(text, ","), lambda f: F.btrim(f, F.lit(WHITE))), 1) != HEADER_FIRST_FIELD)


def read_profile_text(spark, path: str, width: int = SLOTS, keep_skipped: bool = False) -> DataFrame:
    """Read wide profile text files (``sensor,date,r0..r{width-1}`` lines) into parsed lines.

    Each line keeps its file and 1-based line number so rejected lines can be
    traced. Large files are read in splits by many tasks; a line's number is its
    split's offset in the file (from a one-row-per-split count, cumulated per file)
    plus its position in the split, so no file is ever gathered into one task.
    The scan is deterministic, so the count and the numbering see the same ids.
    An upload may also be stored as several files under a folder ``file_name=<upload>``;
    its lines then carry that name, and are numbered within each of its files.
    """
    from pyspark.sql import Window

    named = "file_name" in spark.read.text(path).columns
    reader = spark.read.schema("value string, file_name string") if named else spark.read
    raw = reader.text(path).select(
        F.col("file_name" if named else "_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(offsets.select("_path", "_block", "_offset", "_first"), ["_path", "_block"])
    line_no = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    lines = numbered.select(
        F.xxhash64("_path", line_no).alias("line_id"), "file_name", line_no.alias("line_no"), "line"
    )
    return parse_lines(lines, width, keep_skipped)
