"""Hand-off files: parsing the written lines back gives exactly the rows they came from."""

import os

from pyspark.sql import functions as F

from loadshape.operators import deliveries, labels
from loadshape.plans import cluster_queries, ingest_queries
from loadshape.sources.tables import read_profiles


def test_supervised_lines_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "supervised")
    back = ingest_queries.export_supervised_csv_job(spark, sf001, out)
    parts = F.split(F.col("line"), ", ")
    parsed = back.select(
        "sensor",
        "day",
        F.transform(F.slice(parts, 3, 144), lambda x: x.cast("double")).alias("readings"),
        F.element_at(parts, 147).cast("double").alias("label"),
        F.size(parts).alias("n"),
    )
    want = labels.next_day_labels(deliveries.valid_days(read_profiles(spark, sf001))).select("sensor", "day", "readings", "label")
    assert parsed.where("n != 147").count() == 0
    got = parsed.drop("n")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cluster_report_is_one_ordered_file(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    back = cluster_queries.export_cluster_report_csv(spark, sf001, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as f:
        header = f.readline().strip()
        keys = [tuple(line.split(",")[:2]) for line in f]
    assert header == "sensor,day,cluster,day_mean"
    assert keys == sorted(keys)
    assert back.count() == cluster_queries.export_cluster_report(spark, sf001).count()
