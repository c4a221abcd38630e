import base64
import hashlib
import io
import struct

import pytest
import zstandard

from retainery.llm import warc as W
from retainery.llm.queries import archived_pages


def expected(pages, least=0):
    """The records of pages, by grouping equal payloads."""
    largest, out = {}, []
    for page_id, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    for page_id, _, html in pages:
        data = (html or "").encode()
        name = base64.b32encode(hashlib.sha1(data).digest()).decode()
        other = largest[html or ""]
        again = len(data) >= least and other != (-1 if page_id is None else page_id)
        out.append((page_id, len(data), name, "revisit" if again else "response", other if again else None))
    return sorted(out, key=str)


def found(rows):
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str)


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(spark, least):
    pages = [(1, "http://a.example/é?x=1\r\nX: y", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>"),
             (None, "u", "<p>é</p>"), (5, "u", "z" * 3_000_000), (6, "u", "z" * 3_000_000), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = W.read_archives(W.write_archives(table, least)).collect()
    assert found(rows) == expected(pages, least)
    texts = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert all(bytes(r.payload) == texts[r.page_id] for r in rows if r.record_type == "response")
    assert W.read_archives(W.write_archives(table.where("false"))).count() == 0


def archive(count=400):
    file = io.BytesIO()
    made = [W.record(k, f"http://a.example/{k}", b"<html><body>page %d " % k * 80, None, False) for k in range(count)]
    assert W.write_archive(file, iter(made)) == count
    return made, file.getvalue()


def test_archive_starts_with_its_dictionary():
    made, data = archive()
    assert struct.unpack("<I", data[:4])[0] == W.DICTIONARY_FRAME
    assert list(W.read_archive(io.BytesIO(data))) == made
    size = struct.unpack("<I", data[4:8])[0]
    packed = zstandard.ZstdCompressor().compress(data[8:8 + size])
    other = data[:4] + struct.pack("<I", len(packed)) + packed + data[8 + size:]
    assert list(W.read_archive(io.BytesIO(other))) == made


def test_damage_is_found():
    """The archives and records here are damaged on purpose."""
    made, data = archive()
    with pytest.raises(ValueError, match="inside a record"):
        list(W.read_archive(io.BytesIO(data[:-5])))
    good = made[0]
    for wrong in (good[:-1], good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Date"),
                  good.replace(b"page 0", b"page 1", 1), good + b"x"):
        with pytest.raises(ValueError):
            W.parse(wrong)


def test_whole_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()
    assert found(archived_pages(spark, sf001).collect()) == expected(pages)
