"""Web pages in WARC records inside ZIP packages, written in parallel and read in ranges without unpacking.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and ``indexes/index.cdxj`` (where each record
lies), both stored without further compression, so every record is a range of the package file. To read packages a
task finds the central directory from the end of the file (by its ZIP64 records where sizes need them), locates the
archives and reads their indexes; the ranges are then dealt evenly over all tasks. An archive without an index is one range.

Pages with equal payloads are stored once: the others refer to the first as ``revisit`` records. Tasks reach the packages
through Arrow's file systems, so the folder may be any path or URI that Arrow opens (shared storage on a cluster).
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.skewed_joins import look_up
from loadshape.llm.text_batches import text_slices

#: A task starts a new package after so many bytes.
PACKAGE_BYTES = 1 << 30
#: Neighbouring records are read together up to so many bytes.
RANGE_BYTES = 8 << 20
#: Bytes of packages read by one task.
TASK_BYTES = 64 << 20
CHUNK = 1 << 20
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PACKAGE_SCHEMA = "package string, n_bytes bigint, n_records bigint"
RANGE_SCHEMA = "package string, start bigint, length bigint, zipped boolean"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, payload_digest string, "
    "intact boolean, payload binary"
)
RECORD_NAMES = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
RECORD_TYPES = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]


def _open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a package; Hadoop writes local files as ``file:/path``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record of a page, as a gzip member; a revisit holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": name(first) if revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    return zlib.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", wbits=31)


def _write_package(path: str, records: Iterator[tuple[str, bytes]], limit: int) -> tuple[str, int, int] | None:
    """Write records (URL and bytes) until the package is full; None if there were none."""
    record = next(records, None)
    if record is None:
        return None
    files, inner = _open_fs(path)
    index, at = [], 0
    with files.open_output_stream(inner) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True) as archive:
            while record is not None:
                url, data = record
                archive.write(data)
                index.append(json.dumps({"url": url, "offset": at, "length": len(data), "filename": "data.warc.gz"}))
                at += len(data)
                record = next(records, None) if at < limit else None
        package.writestr(zipfile.ZipInfo(INDEX_MEMBER), "".join(f"{line}\n" for line in index))
    return path, at, len(index)


def write_packages(pages: DataFrame, folder: str, min_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns one row per package, as kept in ``folder/packages``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the smallest page_id is stored and the others revisit
    it. A null html is an empty payload. A package left behind by a lost task isn't among the rows returned.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    groups = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
    firsts = groups.agg(F.min("page_id").alias("first"), F.count("*").alias("members")).where("members > 1 AND first IS NOT NULL")
    linked = look_up(rows, firsts, "digest", "first", rows.count())
    fs_, inner = _open_fs(folder)
    fs_.create_dir(inner, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]):
        def records():
            for batch in text_slices(batches, "html"):
                for page_id, url, html, _, first in zip(*(c.to_pylist() for c in batch.columns)):
                    revisit = first is not None and first != page_id
                    yield url, _record(page_id, url, html.encode(), first, revisit, date)

        waiting = records()
        while written := _write_package(f"{folder}/{uuid.uuid4().hex}.zip", waiting, package_bytes):
            yield pa.RecordBatch.from_pylist([dict(zip(("package", "n_bytes", "n_records"), written))])

    linked.mapInArrow(write, PACKAGE_SCHEMA).write.parquet(f"{folder}/packages")
    return spark.read.parquet(f"{folder}/packages")


# --- reading


def find_packages(spark, folder: str) -> DataFrame:
    """The ZIP files of a folder that any tool has written, with their sizes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return files.select(F.col("path").alias("package"), F.col("length").alias("n_bytes"))


def members(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    """Name, first byte and length of each stored member of a ZIP file, by its central directory."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 98)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at = file.read(length), 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8" if flags & 0x800 else "cp437")
        extra, field = directory[at + 46 + name_len : at + 46 + name_len + extra_len], 0
        while field + 4 <= extra_len:
            kind, field_len = struct.unpack_from("<HH", extra, field)
            if kind == 1:  # ZIP64: 64-bit values for those of the three that are full
                wide = iter(struct.unpack_from(f"<{field_len // 8}Q", extra, field + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            field += 4 + field_len
        at += 46 + name_len + extra_len + comment_len
        if name.startswith(("archive/", "indexes/")) and not name.endswith("/"):
            if method or flags & 1:
                raise ValueError(f"{name} is compressed or encrypted, so its records can't be read in ranges")
            file.seek(header + 26)
            yield name, header + 30 + sum(struct.unpack("<HH", file.read(4))), packed


def _lines(file: pa.NativeFile, start: int, length: int, zipped: bool) -> Iterator[bytes]:
    rest = b""
    for data in _plain(file, start, length, zipped):
        *lines, rest = (rest + data).split(b"\n")
        yield from lines
    if rest:
        yield rest


def _plain(file: pa.NativeFile, start: int, length: int, zipped: bool) -> Iterator[bytes]:
    """The bytes of a range, read in chunks; gzip members are opened one after another."""
    unpack = zlib.decompressobj(wbits=31)
    for at in range(start, start + length, CHUNK):
        file.seek(at)
        data = file.read(min(CHUNK, start + length - at))
        while zipped and data:
            yield unpack.decompress(data)
            data = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(wbits=31)
        if data:
            yield data


def ranges(file: pa.NativeFile) -> Iterator[tuple[int, int, bool]]:
    """Ranges of whole records (first byte, length, gzipped), by the package's indexes; archives without one are one range."""
    found = {name: (start, length) for name, start, length in members(file)}
    archives = {name.rpartition("/")[2]: place for name, place in found.items() if name.startswith("archive/")}
    indexed = set()
    for name, place in found.items():
        if not re.match(r"indexes/.*\.cdxj?(\.gz)?$", name):
            continue
        entries = (json.loads(line[line.index(b"{") :]) for line in _lines(file, *place, name.endswith(".gz")) if b"{" in line)
        records = sorted((e["filename"], int(e["offset"]), int(e["length"])) for e in entries)
        run = None
        for archive, offset, length in records:
            indexed.add(archive)
            if run and run[0] == archive and run[1] + run[2] == offset and run[2] + length <= RANGE_BYTES:
                run = archive, run[1], run[2] + length
                continue
            if run:
                yield archives[run[0]][0] + run[1], run[2], run[0].endswith(".gz")
            run = archive, offset, length
        if run:
            yield archives[run[0]][0] + run[1], run[2], run[0].endswith(".gz")
    for archive, (start, length) in archives.items():
        if archive not in indexed:
            yield start, length, archive.endswith(".gz")


def records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each WARC record in a stream of bytes."""
    chunks, held = iter(chunks), bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            held.extend(next(chunks))

    while True:
        while held[:1] in (b"\r", b"\n"):
            del held[:1]
        if not held:
            if (data := next(chunks, None)) is None:
                return
            held.extend(data)
            continue
        while (end := held.find(b"\r\n\r\n")) < 0:
            fill(len(held) + 1)
        lines = held[:end].decode("utf-8", "replace").split("\r\n")
        fields = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines[1:])}
        size = end + 4 + int(fields["content-length"])
        fill(size)
        yield fields, bytes(held[end + 4 : size])
        del held[:size]


def _row(fields: dict[str, str], block: bytes) -> tuple:
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit" and (length := re.search(rb"(?i)\ncontent-length: *(\d+)", head)):
            size = int(length[1])
    if kind == "revisit":
        digest, intact, payload = stated, None, None
    else:
        digest = payload_digest(payload)
        intact = stated in (None, digest)
    names = (fields.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"))
    return *((name and name.strip("<>")) for name in names), size, digest, intact, payload


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of ``packages`` (package and n_bytes): ids, type, URL, payload with its size and digest.

    The digest is worked out from the payload; ``intact`` says whether it equals the one stated. A revisit has no payload
    of its own; size and digest are those of the page that it refers to.
    """
    spark = packages.sparkSession
    count, total = packages.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    width = spark.sparkContext.defaultParallelism

    def locate(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for package in batch.column("package").to_pylist():
                files, inner = _open_fs(package)
                with files.open_input_file(inner) as file:
                    rows = [(package, *place) for place in ranges(file)]
                types = [pa.string(), pa.int64(), pa.int64(), pa.bool_()]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["package", "start", "length", "zipped"])

    def read(batches: Iterable[pa.RecordBatch]):
        rows, held = [], 0
        make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORD_TYPES)], names=RECORD_NAMES)
        for batch in batches:
            for package, *place in zip(*(c.to_pylist() for c in batch.columns)):
                files, inner = _open_fs(package)
                with files.open_input_file(inner) as file:
                    for fields, block in records(_plain(file, *place)):
                        rows.append(_row(fields, block))
                        held += len(block)
                        if held > RANGE_BYTES:
                            yield make()
                            rows, held = [], 0
        if rows:
            yield make()

    spread = packages.select("package").repartition(max(1, min(count, 4 * width)), "package").mapInArrow(locate, RANGE_SCHEMA)
    return spread.repartition(max(width, total // TASK_BYTES), "package", "start").mapInArrow(read, RECORD_SCHEMA)
