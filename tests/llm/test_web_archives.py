"""Archived pages read back from ZIP packages, compared with the pages. All pages are made up."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from loadshape.llm import web_archives as wa


def test_round_trip_with_revisits(spark, scratch):
    pages = [(i, f"http://example.com/{i}", "same é\r\n\r\n page") for i in range(100, 60, -1)]
    pages += [(1, None, None), (2, "http://example.com/a b\n", ""), (3, "x", "<p>\x00one</p>"), (4, "x", "long " * 200_000), (None, "y", "no id")]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, first string").repartition(4)
    packages = wa.write_packages(df, f"file:{scratch}/warc", package_bytes=2000)
    assert packages.count() > 4
    rows = wa.read_packages(packages).collect()
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in rows}
    assert len(rows) == len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {"": 1, None: 1}.get(html, 61 if "same" in (html or "") else page_id)
        link = ("response", None) if page_id in (first, None) else ("revisit", f"urn:page:{first}")
        assert got[f"urn:page:{page_id or ''}"] == (*link, len(payload), digest, payload if link[0] == "response" else None)
    assert all(r.intact is not False for r in rows)
    found = wa.find_packages(spark, f"{scratch}/warc")
    assert wa.read_packages(found).count() == len(pages)


def test_small_payloads_and_empty_tables(spark, scratch):
    df = spark.createDataFrame([(i, "u", h) for i, h in enumerate(["abc", "abc", "abcd", "abcd"])], "page_id long, url string, html string")
    rows = wa.read_packages(wa.write_packages(df, f"{scratch}/some", min_bytes=4)).collect()
    assert sorted((r.record_id[-1], r.record_type) for r in rows) == [("0", "response"), ("1", "response"), ("2", "response"), ("3", "revisit")]
    assert wa.read_packages(wa.write_packages(df.limit(0), f"{scratch}/none")).count() == 0


def record(text):
    return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)


@pytest.mark.parametrize("wide", [False, True])
def test_packages_of_other_tools(tmp_path, monkeypatch, wide):
    if wide:  # makes zipfile write ZIP64 records for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    texts = [b"one", b"", b"three\r\n\r\n"]
    plain, zipped = b"".join(map(record, texts)), [gzip.compress(record(t)) for t in texts]
    lines = [{"filename": "b.warc.gz", "offset": str(sum(map(len, zipped[:i]))), "length": str(len(z))} for i, z in enumerate(zipped)]
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as package:
        package.comment = b"made up for the test"
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", plain)
        package.writestr("archive/b.warc.gz", b"".join(zipped))
        package.writestr("indexes/index.cdx.gz", gzip.compress("".join(f"com,example)/ 2024 {json.dumps(e)}\n" for e in reversed(lines)).encode()))
    monkeypatch.setattr(wa, "CHUNK", 5)
    with pa.OSFile(str(tmp_path / "x.zip")) as file:
        found = list(wa.ranges(file))
        assert len(found) == 2
        assert [b for place in found for _, b in wa.records(wa._plain(file, *place))] == texts * 2


def test_compressed_archives_are_refused():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/a.warc", "x" * 100)
    with pytest.raises(ValueError, match="compressed"):
        list(wa.members(pa.BufferReader(packed.getvalue())))
    with pytest.raises(ValueError, match="not a ZIP"):
        list(wa.members(pa.BufferReader(b"nothing")))
