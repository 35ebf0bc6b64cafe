"""Corpus queries: each applies one operator to a whole table of a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.llm import (
    fill_in_middle,
    language,
    near_duplicates,
    nearest_vectors,
    packing,
    personal_data,
    piece_matching,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
    web_archives,
)
from loadshape.session import job_folder
from loadshape.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document, plain and disguised."""
    return personal_data.find_personal_data(read_table(spark, root, "documents", "doc_id", "text"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based quality measures and verdict of every document."""
    judged = quality_rules.assess(read_table(spark, root, "documents", "doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(F.col("document.doc_id"), *(F.col(f"metrics.{c}") for c in counts), "base_failed", "kept", "failed")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and which exceed 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents", "doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens placed in as few sequences of 4096 tokens as can be had; a checksum stands for the ids."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return packing.pack(packing.with_checksums(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))))


def _id_part(parts: int) -> Column:
    """A fixed part from 0 to ``parts`` - 1 for each document id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(_id_part(5) != 0))
    return language.predict(docs, profiles).select("doc_id", (_id_part(5) == 0).alias("held_out"), "lang_pred", "score")


def learn_quality(docs: DataFrame, root: str) -> quality_model.FactorisationMachine:
    """A quality model from those of ``docs`` that ``labels`` marks, less the held-out third."""
    labels = read_table(docs.sparkSession, root, "labels", "doc_id", "quality").where(_id_part(3) != 1)
    return quality_model.learn(docs.select("doc_id", "text", "n_chars").join(labels, "doc_id"), ("n_chars",))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from labels of two thirds; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "n_chars")
    scored = quality_model.score(docs, learn_quality(docs, root), ("n_chars",))
    return scored.select("doc_id", (_id_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours by cosine of every fiftieth embedding, among all embeddings."""
    vectors = read_table(spark, root, "embeddings", "vec_id", "embedding")
    return nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents", "doc_id", "text"))


def assign_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of at most 128 MB."""
    return sharding.assign_shards(read_table(spark, root, "documents", "doc_id", "text"))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return piece_matching.encode(docs, tokenizer_file("piece_bpe_32k.model"))


def fill_in_the_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document in fill-in-the-middle order: where it is cut, and digests of the output and of the text restored from it."""
    return fill_in_middle.digests(fill_in_middle.arrange(read_table(spark, root, "documents", "doc_id", "text")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the archives says, after all pages were written to WARC packages."""
    pages = read_table(spark, root, "pages", "page_id", "url", "html")
    records = web_archives.read_packages(web_archives.write_packages(pages, job_folder(spark, "web_archives")))
    number = lambda name: F.nullif(F.regexp_extract(name, "[0-9]+$", 0), F.lit("")).cast("bigint")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
