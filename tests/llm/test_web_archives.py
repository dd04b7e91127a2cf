"""Packing pages into archives and reading them back; ZIP directories against Python's own writer."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from mezze.llm import web_archives as wa


def told(spark, rows, folder=None):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    return wa.read_records(wa.pack_pages(pages, folder))


def test_round_trip_with_copies_and_odd_rows(spark, workdir):
    # Made-up pages: copies, empty ones, a null id, a repeated row, an address with a line break, a very long page.
    long_page = "<p>é</p>" * 500_000
    rows = [(i, f"http://a.example/{i % 7}?q={i}", f"page {i // 3}", None) for i in range(300)]
    rows += [(900, None, None, "x"), (901, "u", "", None), (None, "v", "page 0", None), (5, "w", "page 1", None), (5, "w", "page 1", None)]
    rows += [(950, "http://b.example/\r\nWARC-Type: x", long_page, None)]
    records = told(spark, rows, workdir + "/pages").collect()
    assert len(records) == len(rows)
    by_text = {}
    for page_id, _, html, _ in rows:
        by_text.setdefault(html or "", []).append(page_id)
    number = lambda urn: int(urn.rpartition(":")[2]) if urn.rpartition(":")[2] else None
    want = []
    for text, ids in by_text.items():
        last = max(i for i in ids if i is not None)
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        ids.remove(last)
        want.append((last, len(text.encode()), digest, "response", None, text.encode()))
        want += [(i, len(text.encode()), digest, "revisit", last, None) for i in ids]
    got = [
        (number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and number(r.refers_to), r.payload and bytes(r.payload) if r.payload != b"" else b"")
        for r in records
    ]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.intact for r in records if r.record_type == "response")
    assert {r.target_uri for r in records if r.record_id.endswith(":950")} == {"http://b.example/%0D%0AWARC-Type:%20x"}
    assert {r.target_uri for r in records if r.record_id.endswith(":900")} == {None}


def test_empty_table(spark):
    assert told(spark, []).count() == 0


def test_archives_are_cut_by_size_and_read_by_range(spark, monkeypatch, workdir):
    # All in this process, with small bounds: several archives, and reads of a few records each.
    monkeypatch.setattr(wa, "READ_BYTES", 700)
    path = f"{workdir}/one.wacz"
    archive = wa.ArchiveWriter(path)
    for i in range(50):
        html = f"page {i}".encode()
        archive.add(dict(page_id=i, url=f"http://a/{i}", html=html, payload_bytes=len(html), digest=hashlib.sha1(html).hexdigest(), refers_to=None), wa.CAPTURED_AT)
    archive.close()
    places = sorted(wa.archive_index(path))
    ranges = list(wa._ranges((path, *p) for p in places))
    assert len(ranges) > 10 and all(end - start <= 700 for _, start, end, _ in ranges)
    data = open(path, "rb").read()
    assert [wa.parse_record(data[a : a + n])["payload"] for a, n in places] == [f"page {i}".encode() for i in range(50)]
    with zipfile.ZipFile(path) as plain:  # other tools read the archive as well
        assert plain.testzip() is None
        assert gzip.decompress(plain.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n") == 50


@pytest.mark.parametrize("wide", [False, True])
def test_zip_directory(monkeypatch, wide):
    if wide:  # makes Python's writer use ZIP64 fields for small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as made:
        made.writestr("a", b"x" * 100)
        made.writestr("archive/é.warc", b"stored bytes")
        made.writestr("packed", b"y" * 1000, zipfile.ZIP_DEFLATED)
        made.comment = b"a comment with PK\5\6 and twenty more bytes in it"
    data = out.getvalue()
    assert (b"PK\6\7" in data) == wide
    members = wa.zip_members(out, len(data))
    assert [(m.name, m.stored) for m in members] == [("a", True), ("archive/é.warc", True), ("packed", False)]
    assert data[members[1].start : members[1].start + members[1].size] == b"stored bytes"
    with pytest.raises(ValueError):
        wa.zip_members(io.BytesIO(data[:-60]), len(data) - 60)


def test_compressed_indexes(workdir):
    record = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    path = f"{workdir}/packed-index.wacz"
    with zipfile.ZipFile(path, "w") as made:
        made.writestr("archive/d.warc.gz", record)
        line = b'a 1 {"offset": 0, "length": %d, "filename": "d.warc.gz"}\n' % len(record)
        made.writestr("indexes/index.cdx.gz", gzip.compress(line) + gzip.compress(line))
        made.writestr("indexes/more.cdxj", line * 3, zipfile.ZIP_DEFLATED)
    places = list(wa.archive_index(path))
    assert len(places) == 5 and len(set(places)) == 1
    (start, size), data = places[0], open(path, "rb").read()
    assert wa.parse_record(data[start : start + size])["payload"] == b"hi"
