"""Token counts of whole texts under a SentencePiece model.

Texts travel in Arrow batches that are cut by bytes, and only lengths come back. A text is cut
before each space that follows another character. No piece of the vocabulary holds a space after
another character (checked when the model loads), so no token spans such a cut, and the counts of
the stretches add up to the count of the whole text. Each stretch of a slice is encoded once, however often
it occurs, and a very long text never reaches the encoder whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from loadshape.llm.text_batches import forget_long, number_words, text_slices, texts_of

STRETCH = re.compile(" +[^ ]*")
#: Distinct stretches whose counts a worker remembers from batch to batch.
REMEMBERED = 400_000


class StretchCounter:
    """Counts tokens of stretches: texts whose one leading space has been taken off."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}
        pieces = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the vocabulary has pieces that hold a space after another character")
        if self.encoder.encode("a  b ") == self.encoder.encode("a b"):
            raise ValueError("the model drops repeated spaces; texts can't be cut at spaces")

    def count(self, stretches: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [s for s in stretches if s not in self.known]:
            self.known.update(zip(new, map(len, self.encoder.encode(new, num_threads=1))))
            self.known[""] = 1  # a lone space
        counts = np.fromiter((self.known[s] for s in stretches), np.int64, len(stretches))
        forget_long(self.known, stretches)
        return counts


def cut_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Each text's stretches, less their leading space; an empty text has none.

    SentencePiece writes spaces as U+2581, so that character in a text counts as a space.
    """
    texts = pc.replace_substring(texts, "▁", " ")
    lists = pc.split_pattern(texts, " ")
    runs = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
    odd = pc.or_(runs, pc.equal(texts, ""))
    if not pc.any(odd).as_py():
        return lists
    return pa.array(
        [
            ([s[1:] for s in STRETCH.findall(" " + text)] if text else []) if is_odd else stretches
            for text, is_odd, stretches in zip(texts.to_pylist(), odd.to_pylist(), lists.to_pylist())
        ],
        pa.list_(pa.string()),
    )


@lru_cache(maxsize=2)
def _counter(file_name: str) -> StretchCounter:
    with open(SparkFiles.get(file_name), "rb") as model:
        return StretchCounter(model.read())


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: UTF-8 bytes, tokens, and whether there are more than ``limit`` tokens.

    A null text counts as empty. ``model_path`` is shipped to the executors by Spark.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    file_name = model_path.rstrip("/").rpartition("/")[2]

    def count(batches: Iterable[pa.RecordBatch]):
        counter = _counter(file_name)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            words = number_words(cut_at_spaces(texts))
            tokens = words.sums(counter.count(words.distinct.to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array(tokens > limit),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
