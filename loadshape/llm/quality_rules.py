r"""Rule-based quality filter: one table of thresholds, compiled into Spark expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All measures are built-in SQL functions over the document's own row: no
shuffle and no user functions. A null or empty text has no words.

Windows of eight words are compared by 64-bit hash, within one text only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: The commonest function words of English, Spanish, French and German.
STOP_WORDS = tuple(
    "the of and to in is that for was with on as be by this are it at from or "
    "de la que el en y los del se las un por con una "
    "le les des et du une est dans pour au sur par qui "
    "der die und den von zu das mit sich auf für ist nicht ein".split()
)


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``measure / per`` lies from ``low`` to ``high``."""

    name: str
    measure: str
    per: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.04),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_later(keys: Column, step: int) -> Column:
    """Each key hashed together with the one ``step`` places later."""
    return _let(keys, lambda k: F.transform(k, lambda x, i: F.xxhash64(x, F.get(k, i + step))))


def _window_keys(words: Column) -> Column:
    """A hash of every run of eight words: hashes of one word joined into those of two, four and eight."""
    keys = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        keys = _with_later(keys, step)
    return F.slice(keys, F.lit(1), F.size(words) - (WINDOW - 1))


def _words_in_repeats(keys: Column) -> Column:
    """How many words lie in a window whose key occurs twice or more; ``keys`` are in text order."""
    by_key = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    repeats = _let(
        by_key,
        lambda p: F.filter(p, lambda x, j: (F.get(p, j - 1)["k"] == x["k"]) | (F.get(p, j + 1)["k"] == x["k"])),
    )
    starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
    reach = _let(
        starts,
        lambda s: F.transform(s, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW)))),
    )
    return F.aggregate(reach, F.lit(0), lambda total, x: total + x)


def assess(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure and judge every document.

    Returns ``document`` (a struct of all input columns), ``metrics`` (a struct of counts),
    ``failed`` (names of the rules it breaks), ``base_failed`` (fewer than 20 words, or more than
    30 % of them in repeated windows) and ``kept``. Input columns may have any names.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(body, F.lit(WHITE))
    split = docs.select(
        F.struct("*").alias("document"),
        body.alias("body"),
        F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP)).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"),
    )
    n_words = F.size("words")
    keyed = split.select(
        "document",
        F.struct(
            n_words.cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.regexp_count("body", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        ).alias("counts"),
        F.when(n_words > WINDOW, _window_keys(F.col("words")))
        .otherwise(F.array().cast("array<bigint>"))
        .alias("keys"),
    )
    repeated = F.when(F.size(F.array_distinct("keys")) < F.size("keys"), _words_in_repeats(F.col("keys"))).otherwise(0)
    measured = keyed.select(
        "document", F.struct("counts.*", repeated.cast("bigint").alias("n_repeat_words")).alias("metrics")
    )
    m = F.col("metrics")
    base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    broken = []
    for r in rules:
        ratio = m[r.measure] / F.greatest(m[r.per], F.lit(1))
        broken.append(F.when((ratio < r.low) | (ratio > r.high), F.lit(r.name)))
    judged = measured.select(
        "document", "metrics", F.array_compact(F.array(*broken)).alias("failed"), base_failed.alias("base_failed")
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Each kept document is unpacked from a list of one. A plain filter would be pushed below the measures
    and have Spark compute them once for every place that its condition names them.
    """
    return assess(docs).select(F.inline(F.when(F.col("kept"), F.array("document"))))
