"""Near-duplicate documents: groups linked by a Jaccard similarity of 0.8 or more between their word shingles.

1. *Signatures.* DartMinHash throws darts, placed by hashing, at the region (weight x rank) of every shingle. Per
   coordinate the dart of lowest rank is kept. Two documents share a coordinate with a probability equal to
   their similarity, and a document costs a fixed number of darts, however long its signature.
2. *Candidates.* Coordinates are banded; documents that share a band are joined through the smallest of them, never pair by
   pair. 48 bands of 8 miss a pair at similarity 0.8 with probability 1.5e-4, and more similar ones hardly ever.
3. *Check.* Every true link lies inside a connected group of candidates. Each such group is searched
   exactly on its shingle sets; groups too large for one task are cut into blocks, and every pair of blocks is a task.

Documents with equal shingle sets count as one until the end, so copies cost nothing. Texts without a word
(empty or null) are copies of each other. A text of one to four words is a single shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.skewed_joins import look_up
from loadshape.llm.text_batches import number_words, text_slices, texts_of
from loadshape.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 48, 8
#: Shingles that one task compares exactly; bounds its memory and time.
TASK_SHINGLES = 1_000_000
SLICE_BYTES = 4 << 20
#: Darts thrown at once; bounds the memory of a task.
DARTS_AT_ONCE = 400_000
FRACTION_BITS = 50

#: How likely 0, 1, 2, ... or fewer darts hit a region of area one (Poisson).
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, and where each text's begin (one more entry than texts)."""
    words = number_words(pc.ascii_split_whitespace(texts))
    hashes = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    # leading or trailing white space leaves empty words
    full = np.array(pc.binary_length(words.distinct), np.int64)[words.code] > 0
    owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))[full]
    flat = hashes[words.code][full] if len(hashes) else np.zeros(0, np.uint64)
    start, end = np.searchsorted(owner, owner), np.searchsorted(owner, owner, "right")
    place = np.arange(len(flat))
    shingle = np.zeros(len(flat), np.uint64)
    for step in range(SHINGLE_WORDS):
        later = np.minimum(place + step, len(flat) - 1)
        shingle = _mixed(shingle + np.where(place + step < end, flat[later], np.uint64(0)) + np.uint64(step))
    begins = (place == start) | (place + SHINGLE_WORDS <= end)
    # the text's number and 48 bits of the hash share one key; text_slices hands over far fewer than 2**16 texts
    keys = np.unique(owner[begins].astype(np.uint64) << np.uint64(48) | shingle[begins] >> np.uint64(16))
    starts = np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1))
    return _mixed(keys & np.uint64(0xFFFFFFFFFFFF)), starts


def dart_signatures(elements: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``size`` numbers per set; an empty set gets the largest number throughout.

    ``elements[starts[i]:starts[i + 1]]`` are the hashed elements of set i, with positive weights. Darts fall at
    rate one per unit of weight and rank. The rank limit lets about ``size * (ln(size) + 3)`` darts hit each
    set; the few sets that leave a coordinate without a dart are thrown at again with twice the limit.
    """
    none = np.uint64(2**64 - 1)
    signatures = np.full((len(starts) - 1, size), none)
    total = np.diff(np.concatenate([[0.0], np.cumsum(weights)])[starts])
    reach = np.full(len(total), size * (math.log(size) + 3))
    waiting = np.flatnonzero(total > 0)
    while len(waiting):
        effort = np.cumsum(total[waiting] + reach[waiting])
        todo, waiting = np.split(waiting, [max(1, int(np.searchsorted(effort, DARTS_AT_ONCE)))])
        limit = reach[todo] / total[todo]
        sizes = np.diff(starts)[todo]
        row = np.repeat(np.arange(len(todo)), sizes)
        item = np.repeat(starts[todo] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        levels, ranks = np.ceil(weights[item]).astype(np.int64), np.ceil(limit).astype(np.int64)[row]
        regions = levels * ranks
        at = np.repeat(np.arange(len(item)), regions)
        number = np.arange(len(at)) - np.repeat(np.cumsum(regions) - regions, regions)
        level, rank = number // ranks[at], number % ranks[at]
        region = _mixed(elements[item[at]] + _mixed((level << 32 | rank).astype(np.uint64)))
        hits = np.searchsorted(AT_MOST, (region >> np.uint64(11)) * 2.0**-53)
        dart = np.repeat(np.arange(len(at)), hits)
        nth = np.arange(len(dart)) - np.repeat(np.cumsum(hits) - hits, hits)
        thrown = _mixed(region[dart] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        order = rank[dart].astype(np.uint64) << np.uint64(FRACTION_BITS) | thrown >> np.uint64(64 - FRACTION_BITS)
        aside = _mixed(thrown)
        height = level[dart] + (aside >> np.uint64(32)) * 2.0**-32
        mine = row[at[dart]]
        hit = (order <= limit[mine] * 2.0**FRACTION_BITS) & (height < weights[item[at[dart]]])
        coordinate = (aside & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
        found = np.full(len(todo) * size, none)
        np.minimum.at(found, mine[hit] * size + coordinate[hit].astype(np.int64), order[hit])
        signatures[todo] = found.reshape(len(todo), size)
        again = todo[(signatures[todo] == none).any(axis=1)]
        reach[again] *= 2
        waiting = np.concatenate([waiting, again])
    return signatures


def _prints(docs: DataFrame) -> DataFrame:
    """Per document a fingerprint of its shingle set, the set's size and its band keys."""

    def sign(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            elements, starts = shingle_sets(texts_of(batch))
            sizes = np.diff(starts)
            sums = np.concatenate([[0], np.cumsum(_mixed(elements + np.uint64(1)))]).astype(np.uint64)
            prints = _mixed(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64))
            signatures = dart_signatures(elements, np.ones(len(elements)), starts, BANDS * BAND_ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sizes), 1))
            for place in range(BAND_ROWS):
                bands = _mixed(bands + signatures[:, place::BAND_ROWS])
            keys = bands[sizes > 0].view(np.int64).ravel()
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").cast(pa.int64()),
                    pa.array(prints.view(np.int64)),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys)),
                ],
                names=["id", "print", "size", "bands"],
            )

    return docs.mapInArrow(sign, "id bigint, print bigint, size bigint, bands array<bigint>")


def connected(links: DataFrame) -> DataFrame:
    """The connected groups of links (``a``, ``b``): each ``node`` but the smallest with that smallest as ``root``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. Only joins and minima; no node's neighbours are ever collected.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges, before = links.where("a != b").select(high.alias("node"), low.alias("root")).distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionAll(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
        wide = edges.join(least, "root").select("node", F.least("root", "least").alias("root")).distinct()
        least = wide.groupBy("node").agg(F.min("root").alias("least"))
        near = wide.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = near.where("node != root").distinct().checkpoint()


def exact_links(prints: np.ndarray, sets: list[np.ndarray], similarity: float = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links that join all sets reachable from each other in steps of ``similarity`` or more: (print, first print).

    Each reached set is compared with the sets not reached yet whose sizes allow the similarity.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    prints, sets = prints[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(flat.max() + 1, bool)
    waiting = np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], queue = False, [first]
        while queue and waiting.any():
            i = queue.pop()
            low, high = np.searchsorted(sizes, [similarity * sizes[i] - 1e-6, sizes[i] / similarity + 1e-6])
            if not waiting[low:high].any():
                continue
            own[flat[starts[i] : starts[i + 1]]] = True
            shared = np.add.reduceat(own[flat[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
            own[flat[starts[i] : starts[i + 1]]] = False
            near = shared >= similarity * (sizes[low:high] + sizes[i] - shared) - 1e-6
            reached = low + np.flatnonzero(near & waiting[low:high])
            waiting[reached] = False
            queue += reached.tolist()
            for j in reached:
                yield int(prints[j]), int(prints[first])


def _checked_links(docs: DataFrame, members: DataFrame, tasks: int) -> DataFrame:
    """The exact links inside each candidate group. ``members``: id, print, root of the group and its ``blocks``."""

    def sets(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            elements, starts = shingle_sets(texts_of(batch))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array((elements >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("print", "root", "blocks")), lists], names=["print", "root", "blocks", "shingles"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("root").combine_chunks()
        roots, prints = table.column("root").to_numpy(), table.column("print").to_numpy()
        lists = table.column("shingles").combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        edges, found = [0, *(np.flatnonzero(np.diff(roots)) + 1).tolist(), len(roots)], []
        for a, b in zip(edges, edges[1:]):
            found += exact_links(prints[a:b], [values[offsets[i] : offsets[i + 1]] for i in range(a, b)])
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), ()))], names=["a", "b"])

    chosen = docs.join(members, "id").select("text", "print", "root", "blocks")
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    dealt = (
        chosen.mapInArrow(sets, "print bigint, root bigint, blocks bigint, shingles array<int>")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root")))
        .withColumns({"low": F.least(block, "other"), "high": F.greatest(block, "other")})
    )
    return dealt.groupBy("task", "blocks", "low", "high").applyInArrow(search, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``group_id`` (the smallest id in its group) and ``group_size``.

    ``id`` must be a unique whole number. A document without near duplicates is a group of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = _prints(docs).checkpoint()
    distinct = signed.groupBy("print").agg(F.min("id").alias("id"), F.max("size").alias("size"), F.any_value("bands").alias("bands"))
    bands = distinct.select("print", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("print").alias("head"), F.max("print").alias("last")).where("head != last")
    candidates = connected(bands.join(heads, "band").select(F.col("print").alias("a"), F.col("head").alias("b")))
    grouped = candidates.unionAll(candidates.select(F.col("root").alias("node"), "root").distinct())
    members = distinct.select("id", "print", "size").join(grouped.withColumnRenamed("node", "print"), "print").checkpoint()
    weight = members.groupBy("root").agg(F.ceil(F.sum("size") / TASK_SHINGLES).cast("bigint").alias("blocks"))
    total, most = members.agg(F.sum("size")).first()[0] or 0, weight.agg(F.max("blocks")).first()[0] or 1
    links = _checked_links(docs, members.join(weight, "root").select("id", "print", "root", "blocks"), 1 + total // TASK_SHINGLES)
    groups = connected(links) if most > 1 else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    rooted = (
        signed.select("id", "print")
        .join(groups.withColumnRenamed("node", "print"), "print", "left")
        .select("id", F.coalesce("root", "print").alias("root"))
        .checkpoint()
    )
    named = rooted.groupBy("root").agg(F.struct(F.min("id").alias("group_id"), F.count("*").alias("group_size")).alias("group"))
    found = look_up(rooted, named.withColumn("members", F.col("group.group_size")), "root", "group", rooted.count())
    return found.select(F.col("id").alias(id), "group.group_id", "group.group_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    Rows are told apart by their place in the input, so repeated or missing document ids do no harm; ``docs``
    must give the same rows in the same order each time it is read, as a stored table does.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    surplus = near_duplicate_groups(numbered, row).where(F.col(row) != F.col("group_id")).select(row)
    return numbered.join(surplus, row, "left_anti").select(*docs.columns)
