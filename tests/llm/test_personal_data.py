"""Personal data, plain and disguised. All identifiers here are made up for the test."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from loadshape.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and pd_.passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fine:
                found.append((m.start(), order, kind, m.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab1204.@+- ()", max_size=60))
def test_plain_search_equals_the_patterns(text):
    assert pd_.find_plain(text) == by_pattern(text)


def disguised(text):
    return [(kind, text[start:end]) for start, kind, end in pd_.find_disguised(text, pd_.find_plain(text))]


def test_disguises_map_back_to_the_source():
    assert disguised("write to jo.doe [at] mail (dot) example dot org today") == [("email", "jo.doe [at] mail (dot) example dot org")]
    assert disguised("it is ann at example dot com, ok") == [("email", "ann at example dot com")]
    assert disguised("mail аnn＠example.com") == [("email", "аnn＠example.com")]
    call = "plus four four two zero seven nine four six zero one two three"
    assert disguised(f"call {call} now") == [("phone", call)]
    assert disguised("card 4111–1111–1111–1111.") == [("card", "4111–1111–1111–1111")]
    assert disguised("we met at noon, one or two of us, on the dot") == []


def test_partly_spelled_identifiers():
    for kind, written in (
        ("phone", "+49 170 five five five 1234"),
        ("phone", "plus 49 one seven zero 555 1234"),
        ("ip", "192 dot 168 dot one dot one"),
        ("ip", "192.168.one.one"),
        ("card", "4111 one one one one 1111 111 one"),
        ("email", "ann at example(dot)com"),
        ("email", "ann at one dot com"),
        ("email", "ann at example dot one"),
    ):
        assert disguised(f"so {written}, then") == [(kind, written)]
    for prose in ("in 2024 one of 12 (two at most) met at noon (dot by dot)", "one plus one is two, 3 plus four is 7", "at 10 one or two left; 5.one is section five"):
        assert disguised(prose) == []


def test_every_look_alike_is_normalised():
    assert disguised("card 4111\u00a01111\u00a01111\u00a01111.") == [("card", "4111\u00a01111\u00a01111\u00a01111")]
    assert disguised("call +49\u00a0170\u00a05551234 now") == [("phone", "+49\u00a0170\u00a05551234")]
    changed = [c for c in map(chr, range(0x3000)) if c.translate(pd_.HOMOGLYPHS) != c]
    assert "\u00a0" in changed and all(map(pd_.MAY_IMITATE.search, changed))


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1." * 150_000, "9" * 300_000, "@" * 300_000, "+1" * 150_000, "one " * 80_000, "1 dot " * 50_000, "1" + "." * 300_000):
        pd_.find_disguised(text, pd_.find_plain(text))


def test_rows_and_redaction(spark):
    texts = ["ask ann@example.com or 10.0.0.1", None, "", "nothing here"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r for r in pd_.find_personal_data(docs).collect()}
    spans = "email:4:19,ip:23:31"
    assert (rows[0].n_email, rows[0].n_ip, rows[0].spans) == (1, 1, spans)
    assert rows[0].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert rows[1].base_sha256 == rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: (r.text, r.n_chars) for r in pd_.redact(docs).collect()}
    assert clean == {0: ("ask [EMAIL] or [IP]", 19), 1: (None, None), 2: ("", 0), 3: ("nothing here", 12)}


def test_a_long_contact_list_takes_seconds():
    text = "\n".join(f"user{i}@example.com" for i in range(50_000)) + "\nann at example dot com"
    start = time.monotonic()
    plain = pd_.find_plain(text)
    hidden = pd_.find_disguised(text, plain)
    assert len(plain) == 50_000 and [(kind, text[a:b]) for a, kind, b in hidden] == [("email", "ann at example dot com")]
    assert time.monotonic() - start < 20
