"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is one vector too: those of its letters, permuted by
their place, bound together by multiplication. A text is the sum (bundle) of its trigrams, and a language the
bundle of its training texts. Random vectors of this size are almost orthogonal, so the cosine between
a text and a language tells how much their trigrams agree. Nothing is fixed but the dimension: any alphabet works.

A trigram is centred on each letter; anything that is not a letter counts as a word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.text_batches import text_slices

DIMENSION = 1024
UNKNOWN = "und"
#: Texts and distinct trigrams that are multiplied at once; bounds the memory of a task.
BLOCK_TEXTS, BLOCK_TRIGRAMS = 256, 4096
SLICE_BYTES = 4 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=10_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSION, dtype=np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    places = [trigrams >> 42, trigrams >> 21 & 0x1FFFFF, trigrams & 0x1FFFFF]
    vectors = np.ones((len(trigrams), DIMENSION), np.int8)
    for place, codes in enumerate(places):
        letters, which = np.unique(codes, return_inverse=True)
        vectors *= np.roll(np.stack([_letter_vector(int(c)) for c in letters]), place, axis=1)[which]
    return vectors.astype(np.float32)


def text_vectors(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The bundled vectors of the texts, in blocks of rows; a text without letters gives zeros."""
    lowered = [f" {t.lower()} " if t else " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lowered), np.int64, len(texts)))
    codes = np.where(_letters()[codes], codes, 32)
    middle = np.flatnonzero(codes != 32)
    coded = pa.array(codes[middle - 1] << 42 | codes[middle] << 21 | codes[middle + 1]).dictionary_encode()
    trigrams, which, owner = coded.dictionary.to_numpy(), coded.indices.to_numpy(), owner[middle]
    chunks = [_trigram_vectors(trigrams[at : at + BLOCK_TRIGRAMS]) for at in range(0, min(len(trigrams), 4 * BLOCK_TRIGRAMS), BLOCK_TRIGRAMS)]
    for start in range(0, len(texts), BLOCK_TEXTS):
        rows = min(BLOCK_TEXTS, len(texts) - start)
        first, last = np.searchsorted(owner, [start, start + rows])
        mine, grams = owner[first:last] - start, which[first:last]
        block = np.zeros((rows, DIMENSION), np.float32)
        for number, at in enumerate(range(0, len(trigrams), BLOCK_TRIGRAMS)):
            here = (grams >= at) & (grams < at + BLOCK_TRIGRAMS)
            if here.any():
                vectors = chunks[number] if number < len(chunks) else _trigram_vectors(trigrams[at : at + BLOCK_TRIGRAMS])
                width = len(vectors)
                counts = np.bincount(mine[here] * width + grams[here] - at, minlength=rows * width)
                block += counts.reshape(rows, width).astype(np.float32) @ vectors
        yield block


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per language from all rows of ``text`` and ``lang``; every text weighs the same.

    Tasks return one sum per language, which Spark adds up; the driver gets one vector per language.
    """

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            langs, at = np.array(batch.column("lang").to_pylist(), object), 0
            for block in text_vectors(batch.column("text").to_pylist()):
                own, at = langs[at : at + len(block)], at + len(block)
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + _unit(block[own == lang]).sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    parts = labelled.where("lang IS NOT NULL").select("text", "lang").mapInArrow(bundle, "lang string, total array<double>")
    added = parts.select("lang", F.posexplode("total").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    profiles = added.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("total")).collect()
    return {row["lang"]: _unit(np.array([x for _, x in row["total"]])) for row in sorted(profiles)}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Per document its most similar language and the cosine (0 at least).

    ``und`` and 0 where the text is null or has no letter, or where no language was learned. Ties go to the first by name.
    """
    names = np.array([*profiles, UNKNOWN], object)
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSION)]).T.astype(np.float32)

    def compare(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            best, score = [], []
            for block in text_vectors(batch.column("text").to_pylist()):
                cosines = _unit(block) @ matrix
                cosines[:, -1] = np.where(block.any(axis=1), -2, 2)
                best.append(cosines.argmax(axis=1))
                score.append(np.where(best[-1] == len(profiles), 0, np.clip(cosines.max(axis=1), 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(names[np.concatenate(best)], pa.string()),
                    pa.array(np.concatenate(score), pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(compare, "doc_id bigint, lang_pred string, score double")
