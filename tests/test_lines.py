"""Upload-line parsing: cleaning, validation reasons and the later-file-wins rule."""

import pytest

from loadshape.sources import profile_lines


def _line(sensor, date, values, sep=","):
    return sep.join([sensor, date] + [str(v) for v in values])


@pytest.fixture()
def uploads(spark):
    # Made-up upload lines covering each kind of dirt the parser must handle.
    good = [float(i) for i in range(144)]
    header = ",".join(["sensor", "date"] + [f"m{i}" for i in range(144)])
    lines = [
        ("f1.csv", 1, "﻿" + header),
        ("f1.csv", 2, _line("X1", "2024-01-01", good) + "\r"),
        ("f1.csv", 3, _line("X1", "2024-01-02", good, sep=", ")),
        ("f1.csv", 4, header),
        ("f1.csv", 5, _line("X1", "2024-01-03", good) + ","),
        ("f1.csv", 6, ""),
        ("f1.csv", 7, _line(" X2", "2024-01-01", good)),
        ("f1.csv", 8, _line("", "2024-01-01", good)),
        ("f1.csv", 9, _line("X1", "2024-02-30", good)),
        ("f1.csv", 10, _line("X1", "2024-01-04", good[:143])),
        ("f1.csv", 11, _line("X1", "2024-01-05", good[:10] + ["NA"] + good[11:])),
        ("f1.csv", 12, _line("X1", "2024-01-06", good[:10] + ["1.2.3"] + good[11:])),
        ("f1.csv", 13, _line("X1", "2024-01-07", good[:10] + [""] + good[11:])),
        ("f1.csv", 14, _line("X1", "2024-01-01", good)),
        ("f2.csv", 1, _line("X1", "2024-01-01", [1.5] * 144)),
        ("f2.csv", 2, _line("x1", "2024-01-01", good)),
    ]
    rows = [(i + 1, f, n, t) for i, (f, n, t) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_reasons(uploads):
    parsed = profile_lines.parse_lines(uploads)
    bad = {(r.file_name, r.line_no): r.reason for r in profile_lines.quarantined(parsed).collect()}
    assert bad == {
        ("f1.csv", 8): "no_sensor",
        ("f1.csv", 9): "bad_date",
        ("f1.csv", 10): "ragged",
        ("f1.csv", 11): "bad_number",
        ("f1.csv", 12): "bad_number",
        ("f1.csv", 13): "bad_number",
    }


def test_accepted_profiles(uploads):
    acc = {(r.sensor, str(r.day)): r for r in profile_lines.accepted_profiles(profile_lines.parse_lines(uploads)).collect()}
    assert set(acc) == {("X1", "2024-01-01"), ("X1", "2024-01-02"), ("X1", "2024-01-03"), ("X2", "2024-01-01"), ("x1", "2024-01-01")}
    assert acc[("X1", "2024-01-01")].file_name == "f2.csv" and acc[("X1", "2024-01-01")].readings == [1.5] * 144
    assert acc[("X1", "2024-01-02")].readings == [float(i) for i in range(144)]
    assert acc[("X1", "2024-01-03")].line_no == 5
