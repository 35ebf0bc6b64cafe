"""Wide profile text files: line numbers survive splitting; headers are dropped."""

import os

from pyspark.sql import functions as F

from loadshape.sources import profile_lines


def test_line_numbers_across_splits(spark, scratch):
    src = os.path.join(scratch, "upload")
    os.makedirs(src)
    header = ",".join(["sensor", "date"] + [f"m{i}" for i in range(144)])
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write(header + "\n")
        for d in range(1, 201):
            f.write(f"S1,2024-01-01,{','.join(str(d) for _ in range(144))}\n".replace("2024-01-01", f"2024-{1 + (d - 1) // 28:02d}-{1 + (d - 1) % 28:02d}"))
        f.write("S1,2024-12-31," + ",".join(["1"] * 143) + "\n")
    with open(os.path.join(src, "b.csv"), "w") as f:
        f.write(header + "\n" + "S2,2024-01-01," + ",".join(["2"] * 144) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        parsed = profile_lines.read_profile_text(spark, src)
        rows = parsed.select(F.element_at(F.split("file_name", "/"), -1).alias("f"), "line_no", "reason", "readings").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    a = sorted((r.line_no, r.reason, r.readings[0] if r.readings else None) for r in rows if r.f == "a.csv")
    assert [x[0] for x in a] == list(range(2, 203))
    assert all(x[2] == float(x[0] - 1) for x in a[:-1])
    assert a[-1][1] == "ragged"
    b = [(r.line_no, r.reason) for r in rows if r.f == "b.csv"]
    assert b == [(2, None)]
    plain = spark.read.text(src)
    assert profile_lines.drop_header_lines(plain).count() == 202
    assert profile_lines.drop_header_lines(plain, header=header).count() == 202
