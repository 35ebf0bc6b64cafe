"""Repaired conversations against a plain search over all edits. All turns are made up, faults included."""

import hashlib
import random
from functools import lru_cache

from loadshape.llm import conversations as cv


def by_search(turns):
    """Summary of one conversation from its (turn, role, text) rows in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, last, inserts):
        """Least (cost, audit, repaired lines) from turn ``at`` on."""
        after = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[after]
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        add = lambda cost, letter, lines, rest: found.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        if inserts < 3:
            add(3, "I", (f"{name}:",), best(at, after, inserts + 1))
        if at < len(turns):
            _, role, text = turns[at]
            add(4, "D", (), best(at + 1, last, 0))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                add(3 + extra, "R", (f"{name}:{text}",), best(at + 1, after, 0))
                if role[:1] == after or (role[:1] == "s" and not last):
                    add(extra, "K", (f"{role}:{text}",), best(at + 1, role[:1], 0))
        return min(found) if found else (10**9, "", ())

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = zip(turns, turns[1:])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def check(spark, talks):
    rows = [(i, t, r, x, "extra") for i, talk in enumerate(talks) for t, r, x in talk]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in cv.summarise(cv.repair(df)).collect()}
    order = lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2])
    for i, talk in enumerate(talks):
        assert got[i] == by_search(sorted([(t, *(" " if v is None else v for v in (r, x))) for t, r, x in talk], key=order)), talk
    assert len(got) == len(talks)


def test_random_conversations(spark):
    rng = random.Random(1)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é.", "10"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    turn = lambda n: (rng.choice([n, n, n, n + 1, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")
    check(spark, [[turn(n) for n in range(rng.randrange(1, 12))] for _ in range(300)])


def test_long_conversations_are_solved_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(cv, "STRETCH", 4)
    rng = random.Random(2)
    edits = cv.repair_codes
    talks = [[rng.randrange(12) for _ in range(rng.randrange(1, 60))] for _ in range(40)]
    parts = edits([cv.np.array(t) for t in talks])
    monkeypatch.setattr(cv, "STRETCH", 4096)
    for one, other in zip(parts, edits([cv.np.array(t) for t in talks])):
        assert all((a == b).all() for a, b in zip(one, other))


def test_one_conversation_over_many_partitions(spark):
    check(spark, [[(n, ("user", "assistant")[n * 7 % 5 % 2], f"{n}{'.' * (n % 3)}") for n in range(120)], [(0, "user", "Hi.")]])


def test_no_rows_and_no_ids(spark):
    df = spark.createDataFrame([(None, 1, "user", "a."), (None, 2, "assistant", "b.")], "conv_id long, turn long, role string, text string")
    assert [r.audit for r in cv.summarise(cv.repair(df)).collect()] == ["KK"]
    assert cv.summarise(cv.repair(df.limit(0))).count() == 0
