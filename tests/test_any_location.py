"""Tables under a URI, missing tables, default folders, and white space in uploads."""

import datetime

import pytest

from loadshape.operators import clustering, deliveries
from loadshape.plans import profile_queries
from loadshape.sources import profile_lines
from loadshape.sources.tables import read_profiles, stream_table


def test_stream_reads_a_folder_table_under_a_uri(spark, sf0001, scratch):
    read_profiles(spark, sf0001).repartition(3).write.parquet(f"{scratch}/day_profiles.parquet")
    root = f"file://{scratch}"
    schema = read_profiles(spark, root).schema
    stream = stream_table(spark, root, "day_profiles", schema)
    query = stream.writeStream.format("memory").queryName("uri_stream").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert spark.table("uri_stream").count() == read_profiles(spark, sf0001).count()
    with pytest.raises(FileNotFoundError):
        stream_table(spark, root, "no_such_table", schema)


def test_current_profiles_forget_a_replaced_table(spark, sf0001, scratch):
    table = read_profiles(spark, sf0001)
    path = f"{scratch}/day_profiles.parquet"
    table.write.parquet(path)
    assert profile_queries.current_profiles_job(spark, scratch).count() == table.select("sensor", "day").distinct().count()
    one = table.where("sensor = 'GW00000000'")
    keys = one.select("sensor", "day").distinct().count()
    one.write.mode("overwrite").parquet(path)
    assert profile_queries.current_profiles_job(spark, scratch).count() == keys


def test_white_space_around_fields(spark):
    lines = ["A\t,2024-01-01,1,\t2", "\t", ",", " \r"]
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    got = {r.line_id: (r.sensor, r.reason, r.readings) for r in profile_lines.parse_lines(df, width=2).collect()}
    assert got == {0: ("A", None, [1.0, 2.0]), 2: ("", "no_sensor", None)}


def test_day_means_shuffle_no_readings(spark, sf0001):
    df = deliveries.valid_day_means(read_profiles(spark, sf0001))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "readings" not in plan.split("Project")[0]
    want = deliveries.valid_days(read_profiles(spark, sf0001)).select("sensor", "day", "day_mean")
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))


def test_centre_sets_in_small_chunks_give_the_same_days(spark):
    days = spark.createDataFrame([("A", datetime.date(2024, 1, d), [float(d)] * 4) for d in (1, 2, 3)], "sensor string, day date, readings array<double>")
    centres = {s: [(0, [1.0 * s, 1.0]), (1, [3.0, 3.0])] for s in range(4)}
    whole = clustering.assign(days, centres).collect()
    assert sorted(clustering.assign(days, centres, chunk_values=1).collect()) == sorted(whole)
    assert len(whole) == 12
