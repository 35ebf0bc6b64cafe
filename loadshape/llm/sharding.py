"""Shards of bounded size by extendible hashing.

Every document has a 64-bit address. A shard is a prefix of address bits. One shard holds everything at first; a shard
over the byte limit splits on its next bit, and only such shards do, so dense regions get long prefixes and the
rest stay whole. The directory is worked out on sizes per address cell, not by moving documents about.

The first 40 bits hash the document's id and text. The others hash its row number, so even rows that repeat
exactly can be parted. A single document over the limit is a shard of its own.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.session import ensure_checkpoint_dir

LIMIT_BYTES = 128 << 20
KEY_BITS = 40
ADDRESS_BITS = 64
#: Address bits looked at beyond those that evenly filled shards would need.
SPARE_BITS = 4


def _directory(rows: DataFrame, depth: int, bits: int, limit: int) -> DataFrame:
    """For each cell (``depth + bits`` address bits) the shortest prefix of ``depth`` bits or more that fits the limit.

    Cells that don't fit even whole have null in ``shard_depth``.
    """
    cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("docs"))
    prefixes = cells.withColumn("less", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "prefix", F.expr("shiftrightunsigned(cell, less)")
    )
    sizes = prefixes.groupBy("less", "prefix").agg(F.sum("size").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
    fitting = sizes.where((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1))
    shard = F.struct("less", "prefix", "shard_bytes", "shard_docs")
    widest = prefixes.select("cell", "less", "prefix").join(fitting, ["less", "prefix"], "left")
    found = widest.groupBy("cell").agg(F.max(F.when(F.col("shard_docs").isNotNull(), shard)).alias("shard"))
    return found.select(
        "cell",
        (F.lit(depth + bits) - F.col("shard.less")).alias("shard_depth"),
        F.col("shard.prefix").alias("prefix"),
        F.col("shard.shard_bytes").alias("shard_bytes"),
        F.col("shard.shard_docs").alias("shard_docs"),
    )


def assign_shards(docs: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """One row per document: its UTF-8 bytes, its shard (the prefix as text of 0 and 1) and the shard's size.

    A null text has no bytes. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    low = ADDRESS_BITS - KEY_BITS
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), low), low)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS)
    rest = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        key.bitwiseOR(row).alias("address"),
    ).checkpoint()
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    bits = SPARE_BITS + max(0, math.ceil(math.log2(max(1, total / limit))))
    depth, done = 0, []
    while True:
        bits = min(bits, ADDRESS_BITS - depth)
        cells = rest.withColumn("cell", F.shiftrightunsigned("address", ADDRESS_BITS - depth - bits))
        placed = cells.join(_directory(cells, depth, bits, limit), "cell").checkpoint()
        done.append(placed.where("shard_depth IS NOT NULL"))
        rest = placed.where("shard_depth IS NULL").select("doc_id", "n_bytes", "address")
        depth += bits
        if depth == ADDRESS_BITS or rest.isEmpty():
            break
        bits = 8
    name = F.expr("right(lpad(bin(prefix), 64, '0'), shard_depth)")
    return reduce(DataFrame.unionAll, done).select("doc_id", "n_bytes", name.alias("shard"), "shard_bytes", "shard_docs")
