"""SentencePiece encoding and decoding of BPE models by suffix-array matching.

The distinct stretches of a batch (see ``token_counts``) are written into one buffer, whose suffixes are sorted. Every
piece of the vocabulary then finds all its occurrences at once: they are one range of the sorted suffixes,
and two binary searches give its ends. Each occurrence is an edge from where it starts to where it ends. Edges are
relaxed by position: an edge extends the encoding that ends at its start if its piece may follow that
encoding's last piece. Under byte-pair merging two pieces may be neighbours exactly if merging their joined text gives the two
back, and a text's encoding is the one chain of such neighbours, so each position is reached by one edge.

Where no occurrence of any piece reaches across a position, every encoding has a boundary there. Edges are therefore
numbered by their distance from the last such position, and all edges of one distance are relaxed together.

Characters outside the vocabulary become byte pieces. Null and empty texts have no pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from loadshape.llm.text_batches import forget_long, number_words, text_slices, texts_of
from loadshape.llm.token_counts import cut_at_spaces

SPACE = "▁"
#: Bytes of text whose suffixes are sorted at once.
BUFFER_BYTES = 512 << 10
#: Distinct stretches whose pieces a worker remembers from batch to batch.
REMEMBERED = 600_000
#: Places for remembered pairs of pieces; a pair whose place is taken replaces the older one.
PAIR_PLACES = 4_000_037
SLICE_BYTES = 4 << 20
NORMAL, BYTE = 1, 6


class PieceMatcher:
    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        parsed = schema.ModelProto()
        parsed.ParseFromString(model)
        spec = parsed.normalizer_spec
        if parsed.trainer_spec.model_type != parsed.trainer_spec.BPE or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave the text as it is are supported")
        kinds = [piece.type for piece in parsed.pieces]
        self.scores = {p.piece: p.score for p in parsed.pieces if p.type == NORMAL}
        self.id_of = {p.piece: i for i, p in enumerate(parsed.pieces) if p.type == NORMAL}
        self.byte_ids = np.array([i for i, kind in enumerate(kinds) if kind == BYTE])
        self.text_of = [p.piece for p in parsed.pieces]
        self.bytes_of = np.array([p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in parsed.pieces], object)
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        names = [piece.encode() for piece in self.id_of]
        self.width = max(map(len, names))
        self.ids = np.array(list(self.id_of.values()))
        self.lengths = np.array([len(n) for n in names])
        self.first = np.array(names, f"S{self.width}")
        self.last = np.array([n.ljust(self.width, b"\xff") for n in names], f"S{self.width}")
        self.known: dict[str, bytes] = {}
        self.merges_of: dict[int, list[tuple[float, str, str]]] = {}
        self.pairs = np.full(PAIR_PLACES, -1, np.int64)

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """Byte-pair merging of a piece's text, step by step: the score of the next merge, and the first and last part before it.

        The best-scored neighbours join first, the leftmost among equals. The last step has no next merge.
        """
        if piece not in self.merges_of:
            parts, steps = list(self.text_of[piece]), []
            while True:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores, default=-np.inf)
                steps.append((best, parts[0], parts[-1]))
                if best == -np.inf:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.merges_of[piece] = steps
        return self.merges_of[piece]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether merging the joined text of two pieces gives the two back; ``before`` is -1 where a text begins.

        Both pieces merge side by side until a merge across their border is the best one left.
        """
        right = self._merges(piece)
        if right[-1][1] != self.text_of[piece]:
            return False
        if before < 0:
            return True
        left = self._merges(before)
        i = j = 0
        while True:
            (left_score, _, a), (right_score, b, _) = left[i], right[j]
            across = self.scores.get(a + b, -np.inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _may_follow_each(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pair = (before + 1) * len(self.text_of) + piece
        place = pair % PAIR_PLACES
        found = self.pairs[place]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            distinct, which = np.unique(pair[new], return_inverse=True)
            answers = [self._may_follow(p // len(self.text_of) - 1, p % len(self.text_of)) for p in distinct.tolist()]
            found[new] = (distinct * 2 + answers)[which]
            self.pairs[place[new]] = found[new]
        return (found & 1).astype(bool)

    def _edges(self, buffer: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of every piece."""
        padded = np.frombuffer(buffer + b"\xff" * self.width, np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(buffer)]
        suffixes = np.ascontiguousarray(windows).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.first), np.searchsorted(suffixes, self.last, "right")
        count = high - low
        piece = np.repeat(np.arange(len(self.ids)), count)
        start = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[piece]]
        return start, start + self.lengths[piece], self.ids[piece]

    def _match(self, stretches: list[str]) -> None:
        """Encode stretches, less the space before each, and remember their pieces."""
        coded = [(SPACE + s.replace(" ", SPACE)).encode() for s in stretches]
        buffer = b"\xff".join(coded) + b"\xff"
        places = np.arange(len(buffer) + 1)
        begins = np.cumsum([0, *(len(c) + 1 for c in coded)])
        starts, ends, pieces = self._edges(buffer)

        reaching = np.bincount(starts + 1, minlength=len(places)) - np.bincount(ends, minlength=len(places))
        border = np.cumsum(reaching) == 0
        distance = ends - np.maximum.accumulate(np.where(border, places, 0))[starts]
        distance = distance.astype(np.min_scalar_type(distance.max(initial=0)))  # narrow numbers sort faster
        order = np.argsort(distance, kind="stable")
        starts, ends, pieces = starts[order], ends[order], pieces[order]
        steps = np.flatnonzero(np.diff(distance[order].astype(np.int64), prepend=-1)).tolist()

        last, came_from = np.full(len(places), -1), places.copy()
        for low, high in zip(steps, [*steps[1:], len(starts)]):
            start, end, piece = starts[low:high], ends[low:high], pieces[low:high]
            fresh = border[start]
            before = np.where(fresh, -1, last[start])
            reached = np.flatnonzero(fresh | (before >= 0))
            kept = reached[self._may_follow_each(before[reached], piece[reached])]
            last[end[kept]], came_from[end[kept]] = piece[kept], start[kept]

        characters = np.frombuffer(buffer, np.uint8)
        heads = np.flatnonzero((characters & 0xC0) != 0x80)
        after = np.append(heads[1:], len(buffer))
        unknown = (last[after] < 0) & border[heads] & border[after] & (characters[heads] != 0xFF)
        came_from[after[unknown]] = heads[unknown]

        # All positions on the way back from the stretches' ends, by jumps that double in length.
        passed = np.zeros(len(places), bool)
        passed[begins[1:] - 1] = True
        jump = came_from.copy()
        while True:
            passed[jump[passed]] = True
            further = jump[jump]
            if np.array_equal(further, jump):
                break
            jump = further
        passed[begins] = False
        path = np.flatnonzero(passed)
        size = np.where(last[path] >= 0, 1, path - came_from[path])
        ids = np.repeat(last[path], size)
        offset = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
        in_bytes = ids < 0
        ids[in_bytes] = self.byte_ids[characters[(np.repeat(came_from[path], size) + offset)[in_bytes]]]
        cuts = (4 * np.concatenate([[0], np.cumsum(size)])[np.searchsorted(path, begins)]).tolist()
        flat = ids.astype(np.int32).tobytes()
        self.known.update((s, flat[low:high]) for s, low, high in zip(stretches, cuts, cuts[1:]))

    def encode(self, stretches: list[str]) -> list[bytes]:
        """The piece ids (32-bit integers) of each stretch (without its leading space)."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        some, size = [], 0
        for stretch in dict.fromkeys(s for s in stretches if s not in self.known):
            some.append(stretch)
            size += len(stretch.encode()) + 4
            if size > BUFFER_BYTES:
                self._match(some)
                some, size = [], 0
        if some:
            self._match(some)
        coded = [self.known[s] for s in stretches]
        forget_long(self.known, stretches)
        return coded

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, less the space that encoding puts first."""
        return b"".join(self.bytes_of[ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _matcher(file_name: str) -> PieceMatcher:
    with open(SparkFiles.get(file_name), "rb") as model:
        return PieceMatcher(model.read())


def _shipped(df: DataFrame, model_path: str) -> str:
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id``, the piece ids of its whole text, and whether they decode to exactly that text."""
    file_name = _shipped(docs, model_path)

    def encoded(batches):
        matcher = _matcher(file_name)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            texts = texts_of(batch)
            words = number_words(cut_at_spaces(texts))
            ids = matcher.encode(words.distinct.to_pylist())
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            flat = np.frombuffer(b"".join([ids[c] for c in words.code.tolist()]), np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes[words.code])])[words.starts]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
            exact = [matcher.decode(flat[a:b]) == text for text, a, b in zip(texts.to_pylist(), ends, ends[1:])]
            columns = [batch.column("doc_id").cast(pa.int64()), lists, pa.array(exact)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>, exact boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id`` and the text of its piece ``ids``; null ids give an empty text."""
    file_name = _shipped(encoded, model_path)

    def decoded(batches):
        matcher = _matcher(file_name)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [matcher.decode(np.array(row.values)) if row.is_valid and len(row) else "" for row in some.column("ids")]
                yield pa.RecordBatch.from_arrays([some.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, text string")
