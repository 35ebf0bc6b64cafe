"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. ``run`` writes every stage's result
as Parquet under the checkpoint folder and reads it back for the next one, so a failure costs one stage at most. A stage's
files are removed once the next stage is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadshape.llm import near_duplicates, packing, personal_data, quality_model, quality_rules
from loadshape.llm.queries import learn_quality, tokenizer_file
from loadshape.session import remove_made_folder, scratch_path
from loadshape.sources.tables import read_table


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def keep_by_model(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a model learned from ``labels`` scores as good.

    It learns from the whole ``documents`` table: earlier stages leave too few bad examples.
    """
    examples = read_table(spark, root, "documents", "doc_id", "text", "n_chars")
    return quality_model.keep_good(docs, learn_quality(examples, root), ("n_chars",))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with personal data replaced by placeholders."""
    return personal_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's token ids, each piece with its place in a sequence of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality model", keep_by_model),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; returns the packed pieces."""
    folder = scratch_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_made_folder(spark, f"{folder}/{number - 1}")
    return docs
