"""ARC files of both versions become WARC files that give every page back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from clickcredit.llm.web_archives import convert, read_warc

FIELDS = {
    1: b"URL IP-address Archive-date Content-type Archive-length",
    2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def arc_file(version: int, records: list[tuple[bytes, bytes, bytes]]) -> bytes:
    block = b"%d 0 Example\n%s\n" % (version, FIELDS[version])
    out = [b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain %d\n%s" % (len(block), block)]
    for url, date, body in records:
        more = b"200 - - 0 a.arc " if version == 2 else b""
        out.append(b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (url, date, more, len(body), body))
    return b"".join(out)


def test_archives_of_both_versions(spark, scratch):
    unix, dos = b"HTTP/1.0 200 OK\nServer: x\n\n", b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    # Made-up pages: one holds a blank line of the other kind, two are equal, two are empty.
    page, twice = b"<p>one</p>\r\n\r\n<p>two</p>\n\n", "<p>é</p>".encode()
    pages = {
        "http://a/1": (1, b"20010101000000", unix, page),
        "http://a/2": (1, b"20010102000000", dos, twice),
        "http://a/3": (2, b"20010103000000", unix, twice),
        "http://a/4": (2, b"20010104000000", dos, b""),
        "http://a/5": (2, b"20010105000000", unix, b""),
    }
    os.makedirs(f"{scratch}/arc")
    for version in (1, 2):
        records = [(url.encode(), date, head + body) for url, (v, date, head, body) in pages.items() if v == version]
        with open(f"{scratch}/arc/{version}.arc.gz", "wb") as file:
            file.write(gzip.compress(arc_file(version, records)))
    convert(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = {r.uri: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert set(found) == set(pages)
    for url, (_, _, head, body) in pages.items():
        row = found[url]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (row.payload_bytes, row.http_head) == (len(body), head.decode())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == body
    # The latest of equal payloads is stored, the others refer to it.
    assert {url for url, row in found.items() if row.record_type == "revisit"} == {"http://a/2", "http://a/4"}
    assert found["http://a/2"].refers_to == found["http://a/3"].record_id
    assert found["http://a/4"].refers_to == found["http://a/5"].record_id
