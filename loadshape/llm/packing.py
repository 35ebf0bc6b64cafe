"""Pack tokenised documents into training sequences of fixed length, with a certificate of how few are needed.

1. Every text becomes token ids plus an end token; only documents longer than a sequence are cut.
2. The pieces are dealt at random into groups that fit a task. Each group is packed best-fit decreasing: longest
   piece first, into the fullest sequence that still has room.
3. A lower bound from dual-feasible functions says how many sequences a set of pieces needs at least. A group that
   meets its bound is certified and its full sequences are final.
4. The sequences with room left are where groups lose against packing everything at once. Their pieces are exchanged:
   dealt anew into fewer groups and packed again, until one group is left or the whole packing meets its bound.

Only lengths take part in packing, so a round shuffles a few numbers per piece, never text or token ids. The ids are
written once and joined to the final places.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.text_batches import forget_long, number_words, text_slices, texts_of
from loadshape.session import ensure_checkpoint_dir, scratch_path

CAPACITY = 4096
END_TOKEN = 1
#: Pieces packed together in one task; bounds its memory.
GROUP_PIECES = 50_000
#: Exchanges in a row that may save nothing before the packing counts as final.
PATIENCE = 3
#: Distinct words whose token ids a worker remembers from batch to batch.
REMEMBERED = 400_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>"
PIECE_COLUMNS = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
PLACED_SCHEMA = "piece_no bigint, length bigint, sequence_id bigint, offset bigint, released boolean"


class WordTokens:
    """Token ids of words under a vocabulary whose tokens never cross white space.

    Words of letters share their ids whatever their case and the full stops and commas after them. New ones are
    encoded many to a string: every token that ends a word carries the vocabulary's end-of-word mark, which
    says where each word's ids stop.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        mark = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if mark and token.endswith(mark)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        parts = [self._parts(w) for w in words]
        self._encode([p for p in dict.fromkeys(p for both in parts for p in both) if p not in self.known])
        coded = [self.known[letters] + self.known[rest] for letters, rest in parts]
        forget_long(self.known, words)
        return coded

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A word's letters in lower case and the full stops and commas after them; other words stay whole."""
        if word.isalpha():
            return (word, "") if "Σ" in word else (word.lower(), "")
        letters = word.rstrip(".,")
        if letters.isalpha() and "Σ" not in letters:
            return letters.lower(), word[len(letters) :]
        return word, ""

    def _encode(self, parts: list[str]) -> None:
        plain = [p for p in parts if p.isalpha()]
        for at in range(0, len(plain), 2_000):
            some = plain[at : at + 2_000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(some):
                whole = ids.tobytes()
                self.known.update((p, whole[a:b]) for p, a, b in zip(some, [0, *ends.tolist()], ends.tolist()))
        alone = [p for p in parts if p not in self.known]
        for part, coded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[part] = np.array(coded.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _word_tokens(file_name: str) -> WordTokens:
    return WordTokens(SparkFiles.get(file_name))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document: where it starts, its length and its token ids.

    ``vocabulary`` is a tokenizers JSON file that drops white space. Words repeat, so each distinct word of a
    slice is encoded once. A null or empty text is one piece holding the end token.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    file_name = vocabulary.rstrip("/").rpartition("/")[2]
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]):
        tokens = _word_tokens(file_name)
        for batch in text_slices(batches):
            words = number_words(pc.ascii_split_whitespace(texts_of(batch)))
            ids = np.array([*tokens.ids(words.distinct.to_pylist()), b""], dtype=object)
            rows, coded = [], []
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), words.starts, words.starts[1:]):
                whole = b"".join(ids[words.code[first:last]]) + end
                coded.append(whole)
                for piece, at in enumerate(range(0, len(whole) // 4, capacity)):
                    rows.append((doc_id, piece, at, min(capacity, len(whole) // 4 - at)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            edges = np.concatenate([[0], np.cumsum(columns[-1].to_numpy())])
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([*columns, lists], names=PIECE_COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers, in place of ``ids``."""
    at = pieces.columns.index("ids")
    schema = ", ".join("ids_crc32 bigint" if name == "ids" else f"`{name}` {kind}" for name, kind in pieces.dtypes)

    def digest(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            ids = batch.column(at)
            values, edges = memoryview(ids.values.to_numpy().astype("<i4", copy=False)), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
            yield batch.set_column(at, "ids_crc32", sums)

    return pieces.mapInArrow(digest, schema)


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces need; ``counts[n]`` is the number of pieces of length n.

    The best of a family of dual-feasible functions: for a threshold t, pieces longer than ``capacity - t``
    count as a whole sequence, pieces shorter than t as nothing, the others by length. No packing can put
    pieces whose values sum to more than one sequence into one. Threshold 0 is plain total length.
    """
    lengths = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(counts * lengths)])
    number = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    between = total[capacity - t + 1] - total[t]
    return int(np.max(whole - (-between // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece.

    Sequences are kept by room left, and a bit mask says which amounts of room occur, so finding the
    fullest one that fits takes constant time.
    """
    number = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, opened = capacity, opened, opened + 1
        number[i], offset[i] = own, capacity - room
        if left := room - length:
            with_room[left].append(own)
            rooms |= 1 << left
    return number, offset


def _pack_groups(pieces: DataFrame, groups: int, round_no: int, capacity: int) -> DataFrame:
    """Deal the pieces at random into ``groups`` groups and pack each; sequence ids are unique over all rounds.

    ``released`` marks sequences whose pieces another round may place better: in a group that misses its bound
    all that have room, in a certified group only the emptiest (its pieces fit no fewer, but others may join them).
    """

    def pack_group(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        number, offset = best_fit_decreasing(lengths, capacity)
        used = np.bincount(number, weights=lengths).astype(np.int64)
        if len(used) > least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity):
            released = used < capacity
        else:
            released = (np.arange(len(used)) == np.argmin(used)) & (used < capacity)
        first_id = (round_no << 24 | table.column("_group")[0].as_py()) << 32
        return pa.table(
            [table.column("piece_no"), table.column("length"), pa.array(first_id + number), pa.array(offset), pa.array(released[number])],
            names=["piece_no", "length", "sequence_id", "offset", "released"],
        )

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("piece_no", F.lit(round_no)), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack_group, PLACED_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece of ``token_pieces`` in a sequence; returns the pieces with ``sequence_id`` and ``offset``.

    A sequence is the ``ids`` of its pieces, one after another by ``offset``. Repeated rows are packed like any other.
    An empty input gives an empty result. The pieces and every round are written to the checkpoint folder, so a lost
    executor never changes a placement that a later round builds on.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "packing", uuid.uuid4().hex)
    pieces.withColumn("piece_no", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    waiting = numbered.select("piece_no", "length")
    counts = np.zeros(capacity + 1, np.int64)
    for row in waiting.groupBy("length").count().collect():  # one row for each length up to the capacity
        counts[row["length"]] = row["count"]
    left, bound = int(counts.sum()), least_sequences(counts, capacity)
    final, closed, before, before_pieces, round_no, misses = [], 0, None, left, 0, 0
    while True:
        groups = max(1, -(-left // group_pieces))
        placed = _pack_groups(waiting, groups, round_no, capacity).checkpoint()
        first = F.col("offset") == 0
        sequences, released, left = placed.agg(
            F.count_if(first), F.count_if(first & F.col("released")), F.count_if("released")
        ).first()
        if before is not None and sequences >= before:  # the exchange saved nothing: the former places stand
            misses, round_no = misses + 1, round_no + 1
            if groups > 1 and misses < PATIENCE:
                left = before_pieces
                continue
            final.append(waiting)
            break
        if groups == 1 or not released or closed + sequences <= bound:
            final.append(placed)
            break
        final.append(placed.where(~F.col("released")))
        closed, before = closed + sequences - released, released
        waiting, round_no, misses, before_pieces = placed.where("released"), round_no + 1, 0, left
    places = reduce(DataFrame.unionAll, final).select("piece_no", "sequence_id", "offset")
    return numbered.join(places, "piece_no").drop("piece_no")
