"""Physical plans: the flagship labels need no join and no Python; filters reach the scan."""


from loadshape.plans import profile_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_plan_has_no_join_and_no_python(spark, sf001):
    plan = _plan(profile_queries.next_day_labels(spark, sf001))
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_sensor_filter_reaches_the_scan(spark, sf001):
    plan = _plan(profile_queries.sensor_exact_filter(spark, sf001, "GW00000000"))
    assert "PushedFilters: [IsNotNull(sensor), EqualTo(sensor,GW00000000)]" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(profile_queries.late_delivery_report(spark, sf001))
    assert "ReadSchema: struct<sensor:string,day:date,received_at:timestamp_ntz>" in plan


def test_hot_group_of_copies_is_reduced_before_the_shuffle(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from loadshape.operators import deliveries

    # Made-up deliveries: one (sensor, day) resent 3,000 times, a third of all rows.
    base = spark.range(0, 9000).select(
        F.when(F.col("id") < 3000, F.lit("HOT")).otherwise(F.concat(F.lit("S"), (F.col("id") % 50).cast("string"))).alias("sensor"),
        F.when(F.col("id") < 3000, F.lit(dt.date(2024, 1, 1))).otherwise(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 50).cast("int"))).alias("day"),
        F.array_repeat(F.lit(1.0), 144).alias("readings"),
        F.when(F.col("id") < 3000, F.lit(dt.datetime(2024, 1, 2))).otherwise(F.lit(dt.datetime(2024, 6, 1))).cast("timestamp_ntz").alias("received_at"),
    ).repartition(8)
    cur = deliveries.current_profiles(base)
    plan = _plan(cur)
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning(sensor")
    hot = cur.where("sensor = 'HOT'").collect()
    assert len(hot) == 1 and hot[0].deliveries == 3000 and hot[0].valid
