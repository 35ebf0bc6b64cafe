"""Working through Arrow batches of text in pieces of bounded size.

Spark hands a task Arrow batches with a fixed number of rows; rows can be very
long, so the operators cut every batch into slices by bytes before they make
Python or NumPy objects of it. Words repeat a lot, so most operators look at
each distinct word of a slice once and carry the answers back by word number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
SLICE_ROWS = 20_000
#: Workers remember answers for words up to so many characters; longer ones rarely come back.
LONGEST_REMEMBERED = 64


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text and ``SLICE_ROWS`` rows at most (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // max_bytes + np.arange(batch.num_rows) // SLICE_ROWS
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of a slice's texts: ``distinct[code[starts[i]:starts[i + 1]]]`` are those of text i."""

    distinct: pa.Array
    code: np.ndarray
    starts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``values`` (one for each distinct word) over its words."""
        running = np.concatenate([[0], np.cumsum(values[self.code])])
        return running[self.starts[1:]] - running[self.starts[:-1]]


def number_words(lists: pa.ListArray) -> Words:
    """Number the distinct strings of an array of string lists."""
    offsets = lists.offsets.to_numpy()
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), offsets.astype(np.int64) - offsets[0])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The batch's texts; null counts as empty."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()).cast(pa.string()), "")


def forget_long(known: dict, words: Iterable[str]) -> None:
    """Drop the long ones of ``words`` from a worker's memory, so that its size is bounded by its number of entries."""
    for word in words:
        if len(word) > LONGEST_REMEMBERED:
            known.pop(word, None)
