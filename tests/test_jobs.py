"""Whole jobs on the smallest tables: their laws and their written outputs."""

import math
import os

import numpy as np

from loadshape.plans import ingest_queries


def test_supervised_dataset_rerun_leaves_one_copy(spark, sf0001, scratch):
    out = os.path.join(scratch, "dataset")
    first = ingest_queries.next_day_dataset_job(spark, sf0001, out).count()
    second = ingest_queries.next_day_dataset_job(spark, sf0001, out).count()
    assert first == second == ingest_queries.supervised_rows(spark, sf0001).count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == ingest_queries.bad_line_quarantine(spark, sf0001).count()
