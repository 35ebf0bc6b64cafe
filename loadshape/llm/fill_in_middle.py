"""Fill-in-the-middle training texts: prefix, suffix and middle of a document in a new order, and back again.

A text is cut between two of its lines, drawn from a hash of its id, so a rerun cuts it alike. The parts leave as pieces
of whole lines, each keyed by its document and its place in the output. Spark partitions the pieces by document and sorts
them by place, so a task reads every output in order, one piece at a time, and a very long text is never put together
where only its digest is wanted. To restore a text the task reads the marks in the output, gives every piece its
place in the original and sorts once more; the pieces are together already, so that takes no second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.text_batches import text_slices, texts_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in the original text.
RESTORED = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
DIGESTED = 3
#: A piece holds whole lines up to so many bytes; a longer line is cut.
PIECE_BYTES = 1 << 16

FACTS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
FACT_NAMES = [field.split()[0] for field in FACTS.split(", ")]
PIECE_SCHEMA = f"row bigint, part int, place bigint, piece binary, {FACTS}"
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
PIECE_NAMES = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]


def cut(text: bytes, doc_id: int | None, seed: int, rate: int, spm_rate: int) -> tuple[list[bytes], tuple]:
    """The parts of one output in order, each with its mark, and the facts (n, form, prefix_chars, middle_chars)."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, changed, suffix_first = (int(drawn[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or changed % 100 >= rate or any(mark in text for mark in RESTORED):
        return [text], (len(ends), "plain", None, None)
    units = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    first, last = (int(ends[u - 1]) if u else 0 for u in units)
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    form = "spm" if suffix_first % 100 < spm_rate else "psm"
    front = [PREFIX + prefix, SUFFIX + suffix]
    facts = len(ends), form, len(prefix.decode()), len(middle.decode())
    return [*(front[::-1] if form == "spm" else front), MIDDLE + middle], facts


def in_pieces(part: bytes) -> Iterator[bytes]:
    """The part in pieces of whole lines of at most ``PIECE_BYTES``; an empty part is one empty piece."""
    at = 0
    while len(part) - at > PIECE_BYTES:
        end = part.rfind(b"\n", at, at + PIECE_BYTES) + 1 or at + PIECE_BYTES
        yield part[at:end]
        at = end
    yield part[at:]


def arrange(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """The pieces of every document's output, partitioned by document and sorted by place.

    ``rate`` per cent of the documents change (the others, empty texts and texts that hold a mark stay ``plain``), and of
    those ``spm_rate`` per cent have the suffix first. A null text counts as empty. Rows that repeat stay apart.
    """

    def pieces(batches: Iterable[pa.RecordBatch]):
        for batch in text_slices(batches):
            rows = []
            texts = texts_of(batch).cast(pa.binary())
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts):
                parts, facts = cut(text.as_py(), doc_id, seed, rate, spm_rate)
                places = enumerate(piece for part in parts for piece in in_pieces(part))
                rows += [(row, 0, place, piece, doc_id, *facts) for place, piece in places]
            yield _batch(rows)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    return _in_order(numbered.mapInArrow(pieces, PIECE_SCHEMA).repartition("row"))


def _in_order(pieces: DataFrame) -> DataFrame:
    return pieces.sortWithinPartitions("row", "part", "place")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PIECE_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES)], names=PIECE_NAMES)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for some in text_slices([batch], "piece"):
            yield from zip(*(column.to_pylist() for column in some.columns))


def _in_batches(rows: Iterable[tuple], make: Callable[[list[tuple]], pa.RecordBatch], size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Batches of about 8 MB by ``size`` and 10,000 rows at most."""
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += size(row)
        if held > 8 << 20 or len(waiting) == 10_000:
            yield make(waiting)
            waiting, held = [], 0
    if waiting:
        yield make(waiting)


def texts(arranged: DataFrame) -> DataFrame:
    """One row per document: its facts and the whole output in ``text``."""

    def join(batches: Iterable[pa.RecordBatch]):
        def rows():
            for _, own in groupby(_rows(batches), lambda r: r[0]):
                pieces = list(own)
                yield (*pieces[0][4:], b"".join(r[3] for r in pieces))

        def make(some: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*some), [*PIECE_TYPES[4:], pa.binary()])]
            return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names=[*FACT_NAMES, "text"])

        return _in_batches(rows(), make, lambda r: len(r[-1]))

    return arranged.mapInArrow(join, f"{FACTS}, text string")


def restored(arranged: DataFrame) -> DataFrame:
    """The pieces sorted back into the original texts, by the marks that the outputs hold.

    Each document ends with a piece of part ``DIGESTED``: the SHA-256 of the output that was read.
    """

    def place_back(batches: Iterable[pa.RecordBatch]):
        def rows():
            for row, own in groupby(_rows(batches), lambda r: r[0]):
                digest, part = hashlib.sha256(), 0
                for _, _, place, piece, *facts in own:
                    digest.update(piece)
                    if facts[2] != "plain" and piece[:3] in RESTORED:
                        part, piece = RESTORED[piece[:3]], piece[3:]
                    yield (row, part, place, piece, *facts)
                yield (row, DIGESTED, 0, digest.digest(), *facts)

        return _in_batches(rows(), _batch, lambda r: len(r[3]))

    return _in_order(arranged.mapInArrow(place_back, PIECE_SCHEMA))


def digests(arranged: DataFrame) -> DataFrame:
    """One row per document: its facts, the SHA-256 of its output and that of the text restored from the output."""

    def digest(batches: Iterable[pa.RecordBatch]):
        def rows():
            for _, own in groupby(_rows(batches), lambda r: r[0]):
                original = hashlib.sha256()
                for _, part, _, piece, *facts in own:
                    if part == DIGESTED:
                        yield (*facts, piece.hex(), original.hexdigest())
                    else:
                        original.update(piece)

        def make(some: list[tuple]) -> pa.RecordBatch:
            types = [*PIECE_TYPES[4:], pa.string(), pa.string()]
            names = [*FACT_NAMES, "output_sha256", "restored_sha256"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

        return _in_batches(rows(), make, lambda r: 0)

    return restored(arranged).mapInArrow(digest, f"{FACTS}, output_sha256 string, restored_sha256 string")
