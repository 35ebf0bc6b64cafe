"""Fill-in-the-middle texts against a plain version that works on one text at a time. All texts are made up."""

import hashlib
import re

from loadshape.llm import fill_in_middle as fim


def plainly(doc_id, text, rate=100):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


TEXTS = [None, "", "\n", "one line", "é\n\nß 🎈\nlast", "a\nb<P>c\n", "<\nS>\n<\nP\n", "same\ntext\n", "\r\n\x00 x\ny", *(f"{i}\n" * i for i in range(30))]


def rows_for(spark, monkeypatch):
    monkeypatch.setattr(fim, "PIECE_BYTES", 7)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)


def test_outputs_and_restored_texts(spark, monkeypatch):
    rows, docs = rows_for(spark, monkeypatch)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {i: plainly(i, t or "") for i, t, _ in rows}
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    got = fim.texts(fim.arrange(docs)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    got = fim.digests(fim.arrange(docs)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (*want[i][:4], sha(want[i][4]), sha(t or "")) for i, t, _ in rows}


def test_rate_leaves_texts_plain(spark, monkeypatch):
    rows, docs = rows_for(spark, monkeypatch)
    got = {r.doc_id: tuple(r)[1:] for r in fim.texts(fim.arrange(docs, rate=40)).collect()}
    assert got == {i: plainly(i, t or "", rate=40) for i, t, _ in rows}


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(5, "a\nb\nc")] * 4 + [(None, "a\nb")] * 2, "doc_id long, text string")
    got = fim.digests(fim.arrange(docs)).collect()
    assert [r.doc_id for r in got].count(5) == 4 and len(got) == 6 and len(set(got)) == 2
    assert fim.digests(fim.arrange(docs.limit(0))).count() == 0


def test_a_very_long_text(spark):
    text = "x" * 3_000_000 + "\n" + "short\n" * 200_000
    row = fim.digests(fim.arrange(spark.createDataFrame([(3, text)], "doc_id long, text string"))).first()
    assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert row.output_sha256 == hashlib.sha256(plainly(3, text)[-1].encode()).hexdigest()
