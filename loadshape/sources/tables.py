"""Readers for the project's tables.

Each table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Readers select only the columns a caller asks for, so Parquet pruning applies, and
give the raw upload lines an explicit schema because their text is parsed by hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROFILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType()), False),
    ]
)

FOREST_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("dump", T.StringType(), False),
    ]
)

MLP_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("hidden", T.IntegerType(), False),
        T.StructField("inputs", T.IntegerType(), False),
        T.StructField("decay", T.DoubleType(), False),
        T.StructField("target_scale", T.DoubleType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily profile deliveries: sensor, day, readings, received_at, source."""
    return read_table(spark, root, "day_profiles")


def read_profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw upload lines, read with their declared schema (no inference)."""
    return spark.read.schema(PROFILE_LINE_SCHEMA).parquet(table_path(root, "profile_lines"))


def read_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_forecasts")


def read_centroids(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CENTROID_SCHEMA).parquet(table_path(root, "centroid_sets"))


def read_forest_dumps(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FOREST_DUMP_SCHEMA).parquet(table_path(root, "forest_dumps"))


def read_mlp_models(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MLP_MODEL_SCHEMA).parquet(table_path(root, "mlp_models"))


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read one table of ``root`` as a file stream.

    The stream watches the folder and picks the table's files by name, so a table
    stored as a single file and one stored as a folder of parts both work, under any
    URI that Spark reads. A missing table is an error.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        raise FileNotFoundError(path)
    if files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
