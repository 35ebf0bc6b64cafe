"""Stratified 70/30 split and repeated folds: exact counts, complements, repeatability."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadshape.operators import labels


@pytest.fixture()
def labelled(spark):
    rows = []
    for s, n in (("A", 30), ("B", 10), ("C", 1), ("D", 7)):
        for i in range(n):
            rows.append((s, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i + 1) if s != "D" else 5.0))
    return spark.createDataFrame(rows, "sensor string, day date, label double")


def test_quartile_breaks_and_strata(labelled):
    st = {(r.sensor, r.label): r.stratum for r in labels.quartile_strata(labelled).collect()}
    # labels 1..30: breaks 8.25, 15.5, 22.75 -> strata of 8, 7, 7, 8 rows
    counts = [sum(1 for (s, l), k in st.items() if s == "A" and k == q) for q in range(4)]
    assert counts == [8, 7, 7, 8]
    assert {k for (s, _), k in st.items() if s == "D"} == {0}


def test_split_takes_exact_ceiling_per_stratum(labelled):
    sp = labels.stratified_split(labels.quartile_strata(labelled), 0.7, 2020).toPandas()
    for (_, _), g in sp.groupby(["sensor", "stratum"]):
        assert (g.split == "train").sum() == math.ceil(len(g) * 7 / 10)
    a = sp[sp.sensor == "A"]
    assert sorted(a.groupby("stratum").apply(lambda g: (g.split == "train").sum(), include_groups=False).tolist()) == [5, 5, 6, 6]
    assert (sp[sp.sensor == "D"].split == "train").sum() == 5
    assert len(sp) == labelled.count()


def test_split_is_repeatable_under_repartitioning(labelled):
    a = labels.stratified_split(labels.quartile_strata(labelled), 0.7, 2020)
    b = labels.stratified_split(labels.quartile_strata(labelled.repartition(5).orderBy(F.rand(1))), 0.7, 2020)
    ka = {(r.sensor, r.day, r.split) for r in a.collect()}
    kb = {(r.sensor, r.day, r.split) for r in b.collect()}
    assert ka == kb
    c = labels.stratified_split(labels.quartile_strata(labelled), 0.7, 7)
    assert ka != {(r.sensor, r.day, r.split) for r in c.collect()}


def test_holdout_is_the_complement(labelled):
    sp = labels.stratified_split(labels.quartile_strata(labelled), 0.7, 2020)
    train = sp.where("split = 'train'")
    test = labels.holdout(sp, train)
    assert test.count() + train.count() == labelled.count()
    assert {r.split for r in test.collect()} == {"test"}


def test_repeated_folds_laws(labelled):
    strata = labels.quartile_strata(labelled)
    train = labels.stratified_split(strata, 0.7, 2020).where("split = 'train'")
    folds = labels.repeated_folds(train, 10, 5, 2020).toPandas()
    n_train = train.count()
    groups = train.groupBy("sensor", "stratum").count().count()
    for rep, g in folds.groupby("repeat_no"):
        assert len(g) == n_train and g[["sensor", "day"]].drop_duplicates().shape[0] == n_train
        sizes = g.groupby("fold").size().reindex(range(1, 11), fill_value=0)
        assert sizes.max() - sizes.min() <= groups
        for _, gg in g.groupby(["sensor", "stratum"]):
            s = gg.groupby("fold").size().reindex(range(1, 11), fill_value=0)
            assert s.max() - s.min() <= 1
    by_rep = [tuple(g.sort_values(["sensor", "day"]).fold) for _, g in folds.groupby("repeat_no")]
    assert len(set(by_rep)) > 1
    again = labels.repeated_folds(train.repartition(3), 10, 5, 2020).toPandas()
    assert folds.sort_values(["sensor", "day", "repeat_no"]).fold.tolist() == again.sort_values(["sensor", "day", "repeat_no"]).fold.tolist()
