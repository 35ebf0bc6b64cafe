"""Joins on keys of which a few may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many is looked up in a broadcast table; there can't be more such keys than this.
HOT_SHARE = 1000


def look_up(rows: DataFrame, facts: DataFrame, key: str, value: str, total: int) -> DataFrame:
    """``rows`` with the column ``value`` of ``facts``, null where a key has none.

    ``facts`` has one row per key: ``key``, ``value`` (not null) and ``members``, the number of ``rows`` with that key;
    ``total`` is the number of all ``rows``. Keys of many members are broadcast, at most ``HOT_SHARE`` of them, and
    their rows spread over all tasks of the join that looks up the others.
    """
    hot = F.col("members") * HOT_SHARE > total
    found, rest = f"_hot_{value}", f"_{key}"
    few = facts.where(hot).select(key, F.col(value).alias(found))
    others = facts.where(~hot).select(F.col(key).alias(rest), value)
    spread = rows.join(F.broadcast(few), key, "left").withColumn("_spread", F.when(F.col(found).isNotNull(), F.monotonically_increasing_id()))
    matched = spread.join(
        others.withColumn("_no", F.lit(-1).cast("bigint")),
        (F.col(key) == F.col(rest)) & (F.coalesce("_spread", F.lit(-1).cast("bigint")) == F.col("_no")),
        "left",
    )
    return matched.select(*rows.columns, F.coalesce(found, value).alias(value))
