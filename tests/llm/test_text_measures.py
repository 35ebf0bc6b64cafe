"""Quality rules, token counts and piece encoding against plain Python and the tokenizer library."""

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from loadshape.llm import piece_matching, quality_rules, token_counts

# Made-up texts for the test, odd ones included.
TEXTS = [
    None,
    "",
    " ",
    "a  b   c ",
    "日本語 текст \U0001f600 \x00 zz\t\n\n  x",
    "<s> </s> <unk> <0x41>",
    "x" * 3000 + " " * 77 + "hello",
    "the same eight words are repeated here twice now\nthe same eight words are repeated here twice now\n\n",
    "# of $ the % and & to " * 40,
    "the quick fox and the dog went to the river in the morning with a friend of the farmer " + "y" * 30,
] * 2


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def measured(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_measures_equal_plain_python(docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = quality_rules.assess(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = measured(TEXTS[r.document.doc_id])
        assert tuple(r.metrics[n] for n in names) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_rules_keep_clean_text_and_its_columns(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [9, 19]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_rules_use_no_python(docs):
    plan = quality_rules.assess(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_token_counts_and_pieces_equal_the_library(docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in token_counts.count_tokens(docs, model, limit=10).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert r.over_limit == (r.n_tokens > 10)
    encoded = piece_matching.encode(docs, model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in piece_matching.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_pieces_and_counts_of_random_mixtures_equal_the_library(spark, model):
    # Made-up mixtures: space runs, the space mark itself, repeated characters, bytes outside the vocabulary.
    rng = random.Random(1)
    parts = ["a", "e", "t", "h", " ", "  ", "    ", "the", "ing", "日", "é", "\U0001f600", "\n", "0", "--", "=", "▁"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    texts += [c * n + end for n in range(1, 70) for c, end in ((" ", "x"), ("=", ""), ("a", " "))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)
    encoded = piece_matching.encode(docs, model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == dict(enumerate(want))
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()} == dict(enumerate(map(len, want)))
    assert {r.doc_id: r.text for r in piece_matching.decode(encoded, model).collect()} == {
        i: t.replace("▁", " ") for i, t in enumerate(texts)
    }


def test_workers_do_not_remember_long_texts(model):
    with open(model, "rb") as file:
        data = file.read()
    texts = [chr(0x4E00 + i) * 1000 for i in range(30)] + ["word"]
    for worker in (token_counts.StretchCounter(data), piece_matching.PieceMatcher(data)):
        (worker.count if hasattr(worker, "count") else worker.encode)(texts)
        assert "word" in worker.known and max(map(len, worker.known)) < 100
