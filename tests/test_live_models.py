"""Forecasts for days to come, backtests, model comparison and tree walks: checked row by row or by their laws."""

import datetime as dt
import os

import numpy as np
import pytest
from loadshape.plans import ingest_queries


@pytest.fixture()
def two_levels(spark, scratch):
    """Two groups of constant sensors at 10 and 1000, and one sensor with a single day."""
    rows = []
    for s, level in (("low1", 10.0), ("low2", 10.0), ("high1", 1000.0), ("high2", 1000.0)):
        for i in range(75):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
            rows.append((len(rows), s, day, dt.datetime(2024, 6, 1), [level] * 144))
    rows.append((len(rows), "single", dt.date(2024, 1, 5), dt.datetime(2024, 6, 1), [1000.0] * 144))
    df = spark.createDataFrame(rows, "profile_id bigint, sensor string, day date, received_at timestamp, readings array<double>")
    df.write.parquet(os.path.join(scratch, "day_profiles.parquet"))
    return scratch


def test_upload_folder_receipts(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    good = ",".join(["1.5"] * 144)
    texts = {
        "a.csv": f"﻿sensor,date\r\nS1,2024-01-02,{good}\r\nS1,2024-01-02,{good},\r\ns1,2024-01-01,{good}\r\nS2,2024-01-01,1\r\n",
        "b.csv": "sensor,date\n\n \t\n",
        "c.csv": f",2024-01-01,{good}\n",
    }
    for name, text in texts.items():
        with open(os.path.join(src, name), "w", newline="") as f:
            f.write(text)
    out = os.path.join(scratch, "out")
    got = {r.file_name.split("/")[-1]: tuple(r)[1:] for r in ingest_queries.load_upload_folder(spark, src, out).collect()}
    assert got == {
        "a.csv": (3, 1, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
        "b.csv": (0, 0, 0, None, None),
        "c.csv": (0, 1, 0, None, None),
    }
    bad = spark.read.parquet(out).where("outcome = 'quarantine'").collect()
    assert sorted((r.file_name.split("/")[-1], r.reason) for r in bad) == [("a.csv", "ragged"), ("c.csv", "no_sensor")]


def test_hand_off_files_read_back_exactly(spark, scratch):
    values = [0.1 * i for i in range(145)]
    for name, sep in (("a.txt", ","), ("b.txt", ", ")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(sep.join([name, "2024-01-01", *map(repr, values)]) + "\n")
    got = ingest_queries.import_supervised_csv(spark, scratch).orderBy("sensor").collect()
    assert [tuple(r) for r in got] == [(n, dt.date(2024, 1, 1), values[:-1], values[-1]) for n in ("a.txt", "b.txt")]
