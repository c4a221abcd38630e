"""Web archives (WARC 1.1) compressed with Zstandard, one frame per record.

An archive starts with its compression dictionary in a skippable frame. Pages with equal
payloads are stored once: the others are ``revisit`` records that refer to it. Archives are
written by the tasks into the cluster's shared folder and read back record by record, so memory
does not grow with their size.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, stored

#: First four bytes of the frame that holds the dictionary, and of ordinary frames.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
#: Pages per archive that its dictionary is trained on, and the dictionary's size in bytes.
SAMPLE_PAGES, DICTIONARY_BYTES = 200, 32 * 1024
LEVEL = 3
READ_BYTES = 1 << 20
DATE = "2026-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record: an HTTP response, or a revisit that keeps only its HTTP headers."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", DATE), ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("Content-Type", "application/http;msgtype=response")]
    if revisit:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    else:
        block += payload
    fields.append(("Content-Length", str(len(block))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes) -> dict:
    """A record's fields; raises ``ValueError`` if its headers or lengths are not valid."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _headers(head)
    if missing := [name for name in NEEDED if name not in fields]:
        raise ValueError(f"no {missing[0]} in the record")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"the block has {len(rest) - 4} bytes instead of {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, name = int(_headers(http)["content-length"]), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] != "revisit" and (len(payload) != size or digest(payload) != name):
        raise ValueError("the payload does not match its length or digest")

    def page(field: str) -> int | None:
        value = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value not in ("", "None") else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload_bytes": size, "payload_digest": name, "refers_to": page("warc-refers-to"),
            "payload": None if fields["warc-type"] == "revisit" else payload}


def write_archive(file, records: Iterator[bytes]) -> int:
    """Write records to an open file, a dictionary of the first ones ahead; returns their number."""
    sample = list(islice(records, SAMPLE_PAGES))
    dictionary = None
    if sum(map(len, sample)) > 10 * DICTIONARY_BYTES:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [data[:DICTIONARY_BYTES] for data in sample])
        except zstandard.ZstdError:  # the sample has too little in common
            pass
    if dictionary:
        raw = dictionary.as_bytes()
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    packer, count = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True), 0
    for count, data in enumerate(chain(sample, records), 1):
        file.write(packer.compress(data))
    return count


def read_archive(file) -> Iterator[bytes]:
    """The records of an open archive, one frame at a time; raises ``ValueError`` if it is cut off."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        raw = file.read(struct.unpack("<II", data)[1])
        if raw[:4] == struct.pack("<I", ZSTD_FRAME):  # the dictionary itself may be compressed
            raw = zstandard.ZstdDecompressor().decompress(raw, max_output_size=1 << 27)
        data, dictionary = b"", zstandard.ZstdCompressionDict(raw)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := file.read(READ_BYTES)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns their paths and record counts.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is stored
    and the others refer to it; rows that share that id are all stored. Null html is an empty
    payload, a null id is smaller than any other. An archive that a lost task leaves unfinished is
    not in the result.
    """
    folder = scratch_path(pages.sparkSession, "archives")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("key", F.sha1("html"))
    copies = pages.where(F.octet_length("html") >= least_bytes).groupBy("key").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("key", "kept")
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    rows = pages.join(copies, "key", "left").select("page_id", "url", "html", "kept", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(row["page_id"], row["url"], row["html"].encode(), row["kept"], row["revisit"])
                   for batch in batches for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist())
        first = next(records, None)
        if first is not None:
            place, at = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
            place.create_dir(at)
            name = f"{uuid.uuid4().hex}.warc.zst"
            with place.open_output_stream(f"{at}/{name}", compression=None) as file:
                count = write_archive(file, chain([first], records))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``, checked; a damaged archive fails the job.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (of the
    full payload, also for revisits), ``refers_to`` and ``payload`` (null for revisits).
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            place, at = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
            with place.open_input_stream(at, compression=None) as file:
                records = map(parse, read_archive(file))
                while rows := list(islice(records, 100)):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, "
                                   "payload_digest string, refers_to long, payload binary")
