"""Stages of the corpus pipeline on small tables. All texts are made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from loadshape.llm import packing
from loadshape.llm.queries import tokenizer_file


def test_quality_model_drops_bad_documents_that_pass_the_rules(spark, scratch):
    rng = random.Random(4)
    good, bad = (["the", *("".join(rng.choices(s, k=3)) for _ in range(80))] for s in (["ka", "to", "mi"], ["thh", "xq", "nnt"]))
    text = lambda words: " ".join(rng.choices(words, k=40) + ["the"] * 3)
    rows = [(i, text(good), 1) for i in range(200)]
    rows += [(i, "\n".join([text(bad)] * 3), 0) for i in range(200, 300)]  # repeated lines break a rule
    rows += [(i, text(bad), None) for i in range(300, 310)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t, _ in rows], "doc_id long, text string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if q is not None], "doc_id long, quality int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))

    passed = corpus_pipeline.keep_by_rules(spark, docs, scratch)
    assert {r.doc_id for r in passed.collect()} == {*range(200), *range(300, 310)}
    kept = corpus_pipeline.keep_by_model(spark, passed, scratch)
    assert {r.doc_id for r in kept.collect()} == set(range(200))


def test_packed_sequences_hold_the_tokens_of_the_redacted_text(spark, scratch):
    texts = ["Write to ann@example.com today", "the 2nd text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, corpus_pipeline.hide_personal_data(spark, docs, scratch), scratch)
    rows = sorted(packed.collect(), key=lambda r: r.offset)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    coded = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(["Write to [EMAIL] today", texts[1], ""])}
    assert len({r.sequence_id for r in rows}) == 1 and sorted(r.doc_id for r in rows) == [0, 1, 2]
    assert [i for r in rows for i in r.ids] == [i for r in rows for i in [*coded[r.doc_id], packing.END_TOKEN]]


def test_whole_pipeline(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    source = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    kept = [source[i] for i in packed.doc_id.unique()]
    assert 0 < len(kept) < len(source) and len(set(kept)) == len(kept)  # bad documents and copies went
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {i: tokenizer.decode([t for ids in own.sort_values("piece").ids for t in ids]) for i, own in packed.groupby("doc_id")}
    assert not any("@example" in text.replace(" ", "") for text in texts.values()) and any("EMAIL" in text.upper() for text in texts.values())
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.CAPACITY
