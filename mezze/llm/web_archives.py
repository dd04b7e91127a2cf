"""Web pages in ZIP-packaged archives: packing them, and reading single records without unpacking anything.

An archive is a ZIP file with WARC files under ``archive/`` and their index under ``indexes/``. WARC files are stored, not
compressed again, and every record in them is a gzip member of its own. A record's place in the ZIP file is therefore
known: its WARC file's place, from the ZIP directory, and its offset in that, from the index.

Reading takes three steps. The directory at the end of each archive, in its plain or its ZIP64 form, tells where the
members lie. Their indexes become a table with one row per record. That table is dealt out by place and size, and each task reads
the byte ranges of its records, neighbouring ones at once. Archives may lie in any store that pyarrow reads.

Packing finds pages with equal contents. The one with the largest id is written as a ``response``, all others as a ``revisit``
that names it and holds no contents. Only pages that a Bloom filter finds possibly repeated are shuffled. A null ``html`` is an empty
page, and empty pages are equal as well. A null ``page_id`` is smaller than any other, and its record has an id without a
number; rows that repeat a ``page_id`` are pages of their own. A null ``url`` leaves the record without a target. An empty table makes no
archive, and reading none gives no record. Columns beside ``page_id``, ``url`` and ``html`` may have any name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.repeats import possibly_repeated
from mezze.llm.tables import stored
from mezze.session import scratch_path
from mezze.sources.tables import table_path

#: A new archive is begun when one has this many bytes or records.
ARCHIVE_BYTES = 1 << 28
ARCHIVE_RECORDS = 1 << 18
#: Neighbouring records are read at once up to this many bytes.
READ_BYTES = 1 << 23
#: A reading task gets about this many bytes of records, or fewer where cores would be idle.
TASK_BYTES = 1 << 27
LEAST_TASK_BYTES = 1 << 20
INDEX_TASKS = 10_000
CAPTURED_AT = "1970-01-01T00:00:00Z"
PAGE_ID = "urn:page:"
WARC_NAME = "data.warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, captured_at string, refers_to string, "
    "payload_bytes long, payload_digest string, intact boolean, payload binary"
)


# ---------------------------------------------------------------- packing


def _sort_key(url: str) -> str:
    """The host from its last part on, then the path: pages of one site stand together in an index."""
    try:
        parts = urlsplit(url)
        return ",".join(reversed((parts.hostname or "").split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        return url


def warc_record(page: dict, captured_at: str) -> bytes:
    """One page as a WARC record. ``page`` has page_id, url, html (bytes, None for a revisit), payload_bytes, digest (hex) and refers_to."""
    revisit = page["html"] is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http + (page["html"] or b"")
    number = lambda page_id: f"<{PAGE_ID}{'' if page_id is None else page_id}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": number(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": number(page["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes one archive, record by record."""

    def __init__(self, path: str) -> None:
        store, place = FileSystem.from_uri(path)
        self.path, self.size, self.index = path, 0, []
        self._file = store.open_output_stream(place, compression=None)
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_STORED)
        self._warc = self._zip.open(f"archive/{WARC_NAME}", "w", force_zip64=True)

    def add(self, page: dict, captured_at: str) -> None:
        if page["url"] is not None:
            page["url"] = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"])
        packed = gzip.compress(warc_record(page, captured_at), 6, mtime=0)
        self._warc.write(packed)
        place = {"url": page["url"], "offset": str(self.size), "length": str(len(packed)), "filename": WARC_NAME}
        self.index.append(f"{_sort_key(page['url'] or '-')} {re.sub('[^0-9]', '', captured_at)} {json.dumps(place)}\n")
        self.size += len(packed)

    def close(self) -> dict:
        self._warc.close()
        with self._zip.open("indexes/index.cdxj", "w") as index:
            index.writelines(line.encode() for line in sorted(self.index))
        self._zip.close()
        self._file.close()
        return {"path": [self.path], "n_records": [len(self.index)]}


def _with_first_copies(pages: DataFrame) -> DataFrame:
    """All pages with their digest and length; those that repeat another's contents name it and lose their own."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    pages = pages.select("*", F.length("html").cast("long").alias("payload_bytes"), F.sha1("html").alias("digest"))
    key = F.xxhash64("digest")
    flagged = pages.withColumn("maybe", possibly_repeated(pages.select(key), pages.count()).maybe(key))
    nowhere = F.lit(None).cast("long").alias("refers_to")
    single = flagged.where("not maybe").select("page_id", "url", "html", "payload_bytes", "digest", nowhere)
    several = flagged.where("maybe")
    copies = stored(several.groupBy("digest", "payload_bytes", "page_id", "url").agg(F.count("*").alias("n")), "page-copies")
    last = stored(copies.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("last")), "last-copies")
    # One of the rows that equal the last copy in id and address is the response itself.
    is_last = F.col("page_id").eqNullSafe(F.col("last.page_id")) & F.col("url").eqNullSafe(F.col("last.url"))
    others = copies.join(last, "digest").withColumn("n", F.col("n") - is_last.cast("int")).where("n > 0")
    revisits = others.select(
        "page_id", "url", F.lit(None).cast("binary").alias("html"), "payload_bytes", "digest", F.col("last.page_id").alias("refers_to"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("copy"),
    ).drop("copy")
    responses = several.groupBy("digest").agg(F.max(F.struct("page_id", "url", "payload_bytes", "html")).alias("last"))
    responses = responses.select("last.page_id", "last.url", "last.html", "last.payload_bytes", "digest", nowhere)
    return single.unionByName(responses).unionByName(revisits)


def pack_pages(pages: DataFrame, folder: str | None = None, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder`` and return their paths and numbers of records.

    A task that is tried again writes new files. Only those of finished tasks are in the result; others in the folder are
    incomplete. The default is a new folder in the cluster's shared one.
    """
    folder = (folder or scratch_path(pages.sparkSession, "web-archives")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for at in range(batch.num_rows):
                if archive is None:
                    store, place = FileSystem.from_uri(folder)
                    store.create_dir(place, recursive=True)
                    archive = ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.wacz")
                archive.add({name: batch.column(name)[at].as_py() for name in batch.schema.names}, captured_at)
                if archive.size >= ARCHIVE_BYTES or len(archive.index) >= ARCHIVE_RECORDS:
                    yield pa.RecordBatch.from_pydict(archive.close())
                    archive = None
        if archive is not None:
            yield pa.RecordBatch.from_pydict(archive.close())

    return stored(_with_first_copies(pages).mapInArrow(write, "path string, n_records long"), "archive-list")


# ---------------------------------------------------------------- reading


@dataclass
class Member:
    """A file in a ZIP archive: its name, whether it is stored or compressed, and the range of its bytes."""

    name: str
    stored: bool
    start: int
    size: int


def _read(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends within {size} bytes from {start} on")
    return data


def _directory(file, size: int) -> tuple[int, int]:
    """Start and size of the ZIP directory."""
    start = max(0, size - 22 - 0xFFFF)
    tail = _read(file, start, size - start)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)  # these bytes were part of the comment
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, at = struct.unpack_from("<LL", tail, end + 12)
    locator = start + end - 20
    if locator >= 0 and (found := _read(file, locator, 20)).startswith(b"PK\6\7"):
        length, at = struct.unpack_from("<QQ", _read(file, struct.unpack_from("<Q", found, 8)[0], 56), 40)
    return at, length


def zip_members(file, size: int) -> list[Member]:
    """The members of a ZIP archive of ``size`` bytes, from its directory alone."""
    at, length = _directory(file, size)
    listed, entry, members = _read(file, at, length), 0, []
    while entry < length:
        if listed[entry : entry + 4] != b"PK\1\2":
            raise ValueError("the ZIP directory is damaged")
        method = int.from_bytes(listed[entry + 10 : entry + 12], "little")
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<LLHHH", listed, entry + 20)
        header = int.from_bytes(listed[entry + 42 : entry + 46], "little")
        name = listed[entry + 46 : entry + 46 + n_name].decode("utf-8", "replace")
        extra, entry = entry + 46 + n_name, entry + 46 + n_name + n_extra
        while extra + 4 <= entry:
            kind, n = struct.unpack_from("<HH", listed, extra)
            if kind == 1:  # 64-bit values of the fields that were too small for theirs, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", listed, extra + 4))
                full, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (full, packed, header))
            extra += 4 + n
        entry += n_comment
        # The header before the data has a name and extra fields of its own length.
        n_name, n_extra = struct.unpack_from("<HH", _read(file, header, 30), 26)
        members.append(Member(name, method == 0, header + 30 + n_name + n_extra, packed))
    return members


def _pieces(file, member: Member) -> Iterator[bytes]:
    for at in range(0, member.size, READ_BYTES):
        yield _read(file, member.start + at, min(READ_BYTES, member.size - at))


def _inflated(pieces: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Unpack compressed data, which may have several members."""
    unpack = zlib.decompressobj(wbits)
    for piece in pieces:
        while piece:
            yield unpack.decompress(piece)
            piece = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(wbits)


def _lines(pieces: Iterable[bytes]) -> Iterator[bytes]:
    rest = b""
    for piece in pieces:
        *whole, rest = (rest + piece).split(b"\n")
        yield from whole
    yield rest


def archive_index(path: str) -> Iterator[tuple[int, int]]:
    """Start and size in the archive of each record that its indexes list."""
    store, place = FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        members = zip_members(file, file.size())
        warcs = {m.name.removeprefix("archive/"): m for m in members if m.name.startswith("archive/")}
        for member in members:
            if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name):
                continue
            pieces = _pieces(file, member) if member.stored else _inflated(_pieces(file, member), -15)
            for line in _lines(_inflated(pieces, 31) if member.name.endswith(".gz") else pieces):
                if (at := line.find(b"{")) < 0:
                    continue
                found = json.loads(line[at:])
                warc = warcs[found["filename"].removeprefix("archive/")]
                if not warc.stored:
                    raise ValueError(f"{warc.name} in {path} is compressed as a whole, so its records have no place of their own")
                yield warc.start + int(found["offset"]), int(found["length"])


def parse_record(data: bytes) -> dict:
    """A WARC record, compressed or not, as a row of ``RECORD_SCHEMA``."""
    data = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    block = block[: int(fields["content-length"])]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    told = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    row = {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
    }
    if row["record_type"] == "revisit":
        full = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        return row | {"payload_bytes": int(full[1]) if full else None, "payload_digest": told, "intact": None, "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {"payload_bytes": len(payload), "payload_digest": digest, "intact": told and told == digest, "payload": payload}


def _ranges(places: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Neighbouring records of one archive as one range: path, start, end and the records' own places."""
    path, start, end, records = None, 0, 0, []
    for archive, at, size in places:
        if records and (archive != path or at != end or end - start + size > READ_BYTES):
            yield path, start, end, records
            records = []
        if not records:
            path, start = archive, at
        end = at + size
        records.append((at, size))
    if records:
        yield path, start, end, records


def read_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives at ``archives.path``. ``intact`` tells whether a payload has the digest that its record
    names; the length and digest of a revisit are those of the full payload. Without ``with_payload`` that column is null."""
    index_schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("size", pa.int64())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for start, size in archive_index(path):
                    rows.append({"path": path, "start": start, "size": size})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, index_schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, index_schema)

    record_schema = pa.schema(
        [(n, {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (f.split() for f in RECORD_SCHEMA.split(", "))]
    )

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (place for batch in batches for place in zip(*(batch.column(n).to_pylist() for n in ("path", "start", "size"))))
        file, opened = None, None
        for path, start, end, records in _ranges(places):
            if path != opened:
                store, place = FileSystem.from_uri(path)
                file, opened = store.open_input_file(place), path
            data = memoryview(_read(file, start, end - start))
            rows = []
            for at, size in records:
                row = parse_record(bytes(data[at - start : at - start + size]))
                rows.append(row if with_payload else row | {"payload": None})
            yield pa.RecordBatch.from_pylist(rows, record_schema)

    spark = archives.sparkSession
    paths = archives.select("path").distinct()
    index = stored(paths.repartition(max(1, min(paths.count(), INDEX_TASKS)), "path").mapInArrow(listed, "path string, start long, size long"), "record-places")
    n_tasks = _reading_tasks(spark, index.agg(F.sum("size")).first()[0] or 0)
    near = F.floor(F.col("start") / READ_BYTES)
    dealt = index.repartition(n_tasks, "path", near).sortWithinPartitions("path", "start")
    return dealt.mapInArrow(fetched, RECORD_SCHEMA)


def _reading_tasks(spark: SparkSession, size: int) -> int:
    busy = min(spark.sparkContext.defaultParallelism, math.ceil(size / LEAST_TASK_BYTES))
    return max(1, busy, math.ceil(size / TASK_BYTES))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all pages into archives, read these back, and return what each page's record says."""
    records = read_records(pack_pages(spark.read.parquet(table_path(tables_dir, "pages"))), with_payload=False)
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(PAGE_ID) + 1}) AS long)")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
