"""Look-ups of keys with many and with few rows."""

from loadshape.llm import skewed_joins


def test_frequent_and_rare_keys_get_their_value(spark, monkeypatch):
    monkeypatch.setattr(skewed_joins, "HOT_SHARE", 4)
    keys = ["a"] * 60 + ["b"] * 10 + ["c"] * 5 + [None] * 5 + ["d"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string").repartition(4)
    facts = spark.createDataFrame([("a", 1, 60), ("b", 2, 10), ("d", 4, 1)], "key string, fact int, members long")
    found = skewed_joins.look_up(rows, facts, "key", "fact", len(keys))
    assert found.columns == ["id", "key", "fact"]
    assert sorted(map(tuple, found.collect())) == [(i, k, {"a": 1, "b": 2, "d": 4}.get(k)) for i, k in enumerate(keys)]
