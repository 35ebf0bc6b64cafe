"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

A document is a sparse vector x: one bucket for each distinct hashed word, scaled to unit length, one for the
range that each structure statistic falls in, and one for each metadata column's magnitude. The score is

    logistic(bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)

where the pairwise sum over low-rank vectors v takes linear time as half of |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.text_batches import number_words, text_slices, texts_of

BUCKETS = 1 << 15
RANK = 8
#: The model is fitted on about this many labelled documents at most, chosen by hash; all their text is used.
TRAINING_DOCS = 8_000
SLICE_BYTES = 4 << 20

#: Upper ends of the ranges that each structure statistic is sorted into.
STATISTICS = {
    "words": [5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000],
    "letters_per_word": [3, 4, 4.5, 5, 5.5, 6, 7, 8, 10],
    "distinct_words": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "symbols": [0.001, 0.01, 0.05, 0.1, 0.3, 0.5, 1],
    "capitals": [0.01, 0.05, 0.1, 0.2, 0.4],
    "digits": [0.01, 0.05, 0.1, 0.2, 0.4],
}


@dataclass
class Features:
    """Sparse rows: ``bucket[starts[i]:starts[i + 1]]`` with ``value`` are those of document i."""

    bucket: np.ndarray
    value: np.ndarray
    starts: np.ndarray


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def features(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> Features:
    texts = texts_of(batch)
    n = len(texts)
    words = number_words(pc.ascii_split_whitespace(texts))
    owner = np.repeat(np.arange(n), np.diff(words.starts))
    hashed = np.fromiter(map(_bucket, words.distinct.to_pylist()), np.int64, len(words.distinct))
    keys, counts = np.unique(owner * BUCKETS + hashed[words.code], return_counts=True)
    doc = keys // BUCKETS
    scale = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, n))

    n_words, length = np.maximum(np.diff(words.starts), 1), np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    found = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy()
    statistics = {
        "words": np.diff(words.starts),
        "letters_per_word": length / n_words,
        "distinct_words": np.bincount(doc, minlength=n) / n_words,
        "symbols": found(r"[#*$%&|<>]") / n_words,
        "capitals": found("[A-Z]") / length,
        "digits": found("[0-9]") / length,
    }
    extra = [
        np.array([_bucket(f"\t{name} {step}") for step in range(len(ends) + 1)])[np.searchsorted(ends, statistics[name])]
        for name, ends in STATISTICS.items()
    ]
    for name in metadata:
        known = pc.fill_null(batch.column(name).cast(pa.float64()), 0).to_numpy()
        magnitude = np.log2(1 + np.maximum(np.nan_to_num(known), 0)).astype(int).clip(0, 64)
        extra.append(np.array([_bucket(f"\t{name} {step}") for step in range(65)])[magnitude])

    docs = np.concatenate([doc, np.tile(np.arange(n), len(extra))])
    order = np.argsort(docs, kind="stable")
    return Features(
        np.concatenate([keys % BUCKETS, *extra])[order],
        np.concatenate([counts / scale[doc], np.ones(n * len(extra))])[order].astype(np.float32),
        np.searchsorted(docs[order], np.arange(n + 1)),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows' logits, with the scaled factors and their sums per row."""
        scaled = self.factors[x.bucket] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.starts[:-1], axis=0)
        alone = np.add.reduceat((scaled**2).sum(axis=1), x.starts[:-1])
        linear = np.add.reduceat(self.weights[x.bucket] * x.value, x.starts[:-1])
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - alone), scaled, sums

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x)[0].clip(-40, 40)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, step: float = 0.05, decay: float = 1e-5) -> FactorisationMachine:
    """Logistic loss, mini-batches of 64 rows, AdaGrad steps. Repeatable: the order of rows is drawn with a fixed seed.

    Without any label the model scores one half.
    """
    rng = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(BUCKETS, np.float32), rng.normal(0, 0.05, (BUCKETS, RANK)).astype(np.float32))
    seen_w, seen_v, seen_b = np.full(BUCKETS, 1e-6, np.float32), np.full((BUCKETS, RANK), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            some = order[at : at + 64]
            sizes = [len(rows[i][0]) for i in some]
            x = Features(np.concatenate([rows[i][0] for i in some]), np.concatenate([rows[i][1] for i in some]), np.cumsum([0, *sizes]))
            logits, scaled, sums = model.logits(x)
            error = (1 / (1 + np.exp(-logits.clip(-40, 40))) - labels[some]) / len(some)
            each = (np.repeat(error, sizes) * x.value).astype(np.float32)
            touched, place = np.unique(x.bucket, return_inverse=True)
            grad_w = np.bincount(place, each, len(touched)) + decay * model.weights[touched]
            pull = each[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            grad_v = np.stack([np.bincount(place, pull[:, f], len(touched)) for f in range(RANK)], axis=1) + decay * model.factors[touched]
            seen_w[touched] += grad_w**2
            seen_v[touched] += grad_v**2
            seen_b += error.sum() ** 2
            model.weights[touched] -= step * grad_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= step * grad_v / np.sqrt(seen_v[touched])
            model.bias -= step * error.sum() / np.sqrt(seen_b)
    return model


def learn(labelled: DataFrame, metadata: tuple[str, ...] = (), most: int = TRAINING_DOCS) -> FactorisationMachine:
    """Fit on rows of ``doc_id``, ``text``, ``quality`` (0 or 1; null is left out) and the metadata columns.

    Above ``most`` rows a share of them is chosen by a hash of ``doc_id``, so the driver gets a bounded number of
    sparse vectors whatever the size of the corpus.
    """
    labelled = labelled.where("quality IN (0, 1)")
    share = min(1.0, most / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def vectors(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            x = features(batch, metadata)
            offsets = pa.array(x.starts, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, t)) for v, t in ((x.bucket, pa.int32()), (x.value, pa.float32()))]
            yield pa.RecordBatch.from_arrays([*lists, batch.column("quality").cast(pa.int32()), batch.column("doc_id").cast(pa.int64())], names=["bucket", "value", "quality", "doc_id"])

    rows = (
        chosen.select("doc_id", "text", "quality", *metadata)
        .mapInArrow(vectors, "bucket array<int>, value array<float>, quality int, doc_id bigint")
        .toArrow()
        .sort_by("doc_id")
    )
    pairs = [(np.array(b.values), np.array(v.values)) for b, v in zip(rows.column("bucket"), rows.column("value"))]
    return fit(pairs, rows.column("quality").to_numpy())


def score(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Per document the probability of quality label 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            scores = shared.value.scores(features(batch, metadata)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text", *metadata).mapInArrow(apply, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = (), least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def filtered(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            yield batch.filter(pa.array(shared.value.scores(features(batch, metadata)) >= least))

    return docs.mapInArrow(filtered, docs.schema)
