"""Repair chat transcripts so that roles alternate: an optional system turn, then user and assistant in turn.

Blank and repeated turns go; any other turn is kept, given the other role or deleted, and empty turns are inserted where one
is missing. Of all cheapest repairs the one whose edits come first in the alphabet is taken, so a rerun repairs alike.

1. Spark sorts all turns by conversation and turn and numbers them; a conversation may span many sorted partitions.
2. Faults are marked by aggregation. What goes on to the repair is a few bytes for each turn, never its text.
3. A conversation is a graph: a node for every turn and role so far, an arc for every edit. Costs to the end are summed up
   from the last turn to the first. Arcs on cheapest paths are then ranked by the edits that follow, first by one, then by
   two, four and so on; each ranking joins two of the last, and pointers double their reach with it. The ranks say which arc
   starts the least path, the pointers list it.
4. The edits are joined to the texts by turn number.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.session import scratch_path

SPACES = " \t\n\x0b\f\r"
#: Edits in the order of their letters: delete, insert, keep, rerole.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Roles so far: none, system last, user last, assistant last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
FAR = 1 << 40
#: A turn's code is 3 * role + fault, with role 0 for any other; ``END`` follows the last turn.
SOUND, TRUNCATED, DOOMED, END = 0, 1, 2, 12
#: Turns solved at a time; longer conversations are solved stretch by stretch.
STRETCH = 4096
BATCH_TURNS = 20_000

EDIT_SCHEMA = "turn_no bigint, position bigint, edit string, new_role string, out_of_turn boolean"
SUMMARY_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and resulting state of each edit, by turn code and state."""
    cost, state = np.full((END + 1, 4, 4), FAR), np.zeros((END + 1, 4, 4), np.int64)
    for code in range(END + 1):
        role, fault = divmod(code, 3)
        for now in range(4):
            after = FOLLOWING[now]
            state[code, now] = now, after, role % 4, after
            cost[code, now, [DELETE, INSERT]] = 0 if code == END else DELETE_COST, INSERT_COST
            if code != END and fault != DOOMED:
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                cost[code, now, REROLE] = REROLE_COST + extra
                if role == after or (role == SYSTEM and now == START):
                    cost[code, now, KEEP] = extra
    return cost, state


COST, STATE = _edit_tables()


def costs_to_end(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost from every turn and state to the end: one conversation a row; ``after`` is the cost behind the last turn."""
    costs = np.empty((len(codes), codes.shape[1] + 1, 4), np.int64)
    costs[:, -1] = after
    for at in range(codes.shape[1] - 1, -1, -1):
        code, rest = codes[:, at], costs[:, at + 1]
        steps = COST[code] + np.take_along_axis(rest[:, None, :], STATE[code], 2)
        steps[:, :, INSERT] = FAR
        best = steps.min(2)
        for _ in range(2):  # no gap needs more than two inserted turns
            best = np.minimum(best, INSERT_COST + best[:, FOLLOWING])
        costs[:, at] = np.minimum(best, FAR)
    return costs


def least_path(codes: np.ndarray, costs: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The edits of each conversation's least cheapest path, in order: conversation, turn, edit and state after it."""
    many, width = codes.shape
    targets = np.take_along_axis(costs[:, 1:, None, :], STATE[codes], 3)
    targets[..., INSERT] = costs[:, :-1][..., FOLLOWING]
    optimal = (COST[codes] + targets == costs[:, :-1, :, None]) & (costs[:, :-1, :, None] < FAR)
    conversation, turn, state, edit = np.nonzero(optimal)
    node = (conversation * (width + 1) + turn) * 4 + state
    state_after = STATE[codes[conversation, turn], state, edit]
    target = (conversation * (width + 1) + turn + (edit != INSERT)) * 4 + state_after
    stop = len(node)

    def least_arc(nodes: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The arc of least rank that leaves each node, or ``stop``."""
        order = np.lexsort((rank[:-1], node))
        at = np.searchsorted(node[order], nodes)
        found = np.append(order, stop)[at]
        return np.where(np.append(node, -1)[found] == nodes, found, stop)

    rank = np.append(edit + 1, 0)
    jump = np.append(least_arc(target, rank), stop)
    jumps = []
    while (jump != stop).any():
        jumps.append(jump)
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    path = least_arc(np.arange(many) * (width + 1) * 4 + entry, rank)[:, None]
    for jump in jumps:
        path = np.concatenate([path, jump[path]], axis=1)
    path = path[path != stop]
    return conversation[path], turn[path], edit[path], state_after[path]


def repair_codes(conversations: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each conversation's turn codes: the edits in order, the turn each applies to and the state after it.

    An inserted turn stands before the turn named, or at the end if that is one past the last.
    """
    done: list = [None] * len(conversations)
    widths = np.array([1 << len(c).bit_length() for c in conversations])
    finish = np.array([0, FAR, FAR, 0])
    for width in np.unique(widths):
        members = np.flatnonzero(widths == width)
        codes = np.full((len(members), width), END)
        for row, member in enumerate(members):
            codes[row, : len(conversations[member])] = conversations[member]
        edges = range(0, int(width), STRETCH)
        behind = {edges[-1]: np.tile(finish, (len(members), 1))}
        for at in edges[:0:-1]:
            behind[at - STRETCH] = costs_to_end(codes[:, at : at + STRETCH], behind[at])[:, 0]
        parts, state = [], np.zeros(len(members), np.int64)
        for at in edges:
            some = codes[:, at : at + STRETCH]
            row, turn, edit, after = least_path(some, costs_to_end(some, behind[at]), state)
            state[row] = after  # the last edit of each conversation wins
            real = (some[row, turn] != END) | (edit == INSERT)
            parts.append([x[real] for x in (row, turn + at, edit, after)])
        row, turn, edit, after = map(np.concatenate, zip(*parts))
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(members) + 1))
        for member, first, last in zip(members, bounds, bounds[1:]):
            own = order[first:last]
            done[member] = edit[own], np.minimum(turn[own], len(conversations[member])), after[own]
    return done


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Turn numbers and codes of each conversation of a sorted partition."""
    held, before = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, numbers, codes = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        one, next_one = ids[:-1], ids[1:]
        changed = pc.coalesce(pc.not_equal(one, next_one), pc.xor(pc.is_null(one), pc.is_null(next_one)))
        starts = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
        for first, last in zip(starts, starts[1:]):
            if held and (first or ids[0].as_py() != before):
                yield tuple(map(np.concatenate, zip(*held)))
                held = []
            held.append((numbers[first:last], codes[first:last]))
        before = ids[-1].as_py()
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _edit_batch(conversations: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = []
    for (numbers, codes), (edit, turn, state) in zip(conversations, repair_codes([c for _, c in conversations])):
        roles = codes // 3
        follows = np.append(True, (roles[1:] == FOLLOWING[roles[:-1]]) & (roles[:-1] > 0))
        named = np.isin(edit, [INSERT, REROLE])
        at = np.minimum(turn, len(numbers) - 1)
        columns.append((numbers[at], np.arange(len(edit)), edit, np.where(named, state, 0), ~follows[at] & (edit != INSERT)))
    numbers, position, edit, role, wrong = map(np.concatenate, zip(*columns))
    names = pa.array([None, None, "user", "assistant"])
    arrays = [pa.array(numbers), pa.array(position), pa.array(list(LETTERS)).take(pa.array(edit)), names.take(pa.array(role)), pa.array(wrong)]
    return pa.RecordBatch.from_arrays(arrays, names=["turn_no", "position", "edit", "new_role", "out_of_turn"])


def _plan_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, turns = [], 0
    for conversation in _conversations(batches):
        waiting.append(conversation)
        turns += len(conversation[0])
        if turns > BATCH_TURNS:
            yield _edit_batch(waiting)
            waiting, turns = [], 0
    if waiting:
        yield _edit_batch(waiting)


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit: conv_id, position (from 0), edit, fault, out_of_turn, and turn, role and text after the edit.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as one space. Turns are taken by number, nulls
    first, and by role and text where numbers repeat. Deleted turns keep their text here; leave them out (``edit <> 'D'``)
    to have the repaired conversations. ``out_of_turn`` marks turns whose role can't follow that of the turn before them.
    An inserted turn has a null turn. Rows with a null conv_id are one conversation.
    """
    spark = turns.sparkSession
    plain = turns.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("row")
    )
    path = scratch_path(spark, "conversations", uuid.uuid4().hex)
    in_order = plain.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text", "row").drop("row")
    in_order.withColumn("turn_no", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)

    firsts = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("turn_no").alias("turn_no"))
    body = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("first_seen").isNull(), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    seen = firsts.select("turn_no", F.lit(True).alias("first_seen"))
    marked = numbered.join(seen, "turn_no", "left").withColumn("fault", fault)
    role = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    code = 3 * F.when(F.col("role") != "", role).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED).when(
        F.col("fault").isNull(), SOUND
    ).otherwise(DOOMED)
    coded = marked.select("conv_id", "turn_no", code.cast("int").alias("code"))
    edits = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no").mapInArrow(_plan_edits, EDIT_SCHEMA)

    inserted = F.col("edit") == "I"
    return marked.join(edits, "turn_no").select(
        "conv_id",
        "position",
        "edit",
        F.when(~inserted, F.col("fault")).alias("fault"),
        "out_of_turn",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``: missing turn numbers, faults, cost, edits and a digest of the repaired text.

    Texts pass through in order, one at a time; none are collected. The digest covers ``role:text`` lines.
    """
    edit_costs = dict(zip(LETTERS, (DELETE_COST, INSERT_COST, 0, REROLE_COST)))

    def rows(batches: Iterable[pa.RecordBatch]):
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, own in groupby(every, lambda r: r[0]):
            audit, faults, digest = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), hashlib.sha256()
            first = last = None
            turns = illegal = cost = written = 0
            for _, _, edit, fault, out_of_turn, turn, role, text in own:
                audit.append(edit)
                illegal += out_of_turn
                cost += edit_costs[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                if edit != "D":
                    digest.update(f"{chr(10) * (written > 0)}{role}:{text}".encode())
                    written += 1
            gaps = last - first + 1 - turns if turns else 0
            yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def batches_of(batches: Iterable[pa.RecordBatch]):
        names = [field.split()[0] for field in SUMMARY_SCHEMA.split(", ")]
        types = [*[pa.int64()] * 7, pa.string(), pa.string()]
        waiting = []
        for row in rows(batches):
            waiting.append(row)
            if len(waiting) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names=names)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names=names)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(batches_of, SUMMARY_SCHEMA)
