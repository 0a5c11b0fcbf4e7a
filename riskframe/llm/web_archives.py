"""Web pages in Zstandard-compressed WARC archives, written and read back.

An archive starts with a skippable frame that holds the compression
dictionary; then each record is one frame. The reader loads the dictionary,
decodes frame after frame without holding the archive in memory, and checks
headers, lengths and digests, so a damaged archive fails loudly.

A page whose payload equals that of a page with a smaller id is stored as a
``revisit`` record without its payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.files import new_file, read_file
from riskframe.llm.texts import map_texts, read_corpus, utf8
from riskframe.plans.base import write_table
from riskframe.session import run_folder, ship_package

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_PAGES = 256
SMALLEST_REVISIT = 100
READ_BYTES = 1 << 20
FED_BYTES = 16 << 10
OUT_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, payload binary")


def _header_text(value: str) -> str:
    """A header value can't hold control characters; they are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response, or a revisit if ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_text(url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode().split("\r\n")
    return first, {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}


def parse_record(data: bytes) -> tuple:
    """Columns of ``RECORD`` from one whole record; ValueError if it is inconsistent."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the record is not {length} bytes long")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    full = int(_headers(http)[1]["content-length"])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
    if kind == "response" and (len(payload) != full or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    number = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>$", fields.get(name, ""))) else None
    return (number("warc-record-id"), fields.get("warc-target-uri"), kind, number("warc-refers-to"), digest,
            full, payload if kind == "response" else None)


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for small records; with too few samples to learn from, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1",
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def read_records(source) -> Iterator[tuple]:
    """Records of an archive in order, holding one record and a small buffer."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(length)))
    held, at = b"", 0
    while True:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at == len(held):
                held, at = source.read(READ_BYTES), 0
                if not held:
                    if parts:
                        raise ValueError("the archive ends within a record")
                    return
            fed = held[at:at + FED_BYTES]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield parse_record(b"".join(parts))


def with_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """page_id, url, html, digest and refers_to: the smallest page_id with the same payload, if another page's.

    Payloads below ``smallest`` bytes are never revisits. Rows that share the
    smallest page_id all count as that page.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    repeated = (pages.where(F.octet_length("html") >= smallest).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("digest", "first"))
    return pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row below ``folder``; returns the stored list of archives.

    A NULL html is an empty payload. ``date`` is the capture time to record.
    """
    def work(batches):
        out = pack = None
        n = 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
            records = [record(page_id, url, html, digest, refers_to, date)
                       for page_id, url, digest, refers_to, html in zip(*columns, utf8(batch.column("html")))]
            if out is None:
                learned = train_dictionary([r[:4096] for r in records[:SAMPLE_PAGES]])
                out, path = new_file(f"{folder}/archives", ".warc.zst")
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(learned.as_bytes())) + learned.as_bytes())
                learned.precompute_compress(level=3)
                pack = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True).compress
            for one in records:
                out.write(pack(one))
            n += len(records)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    return write_table(map_texts(with_revisits(pages), work, "path string, n_records bigint"), f"{folder}/files")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives, with the columns of ``RECORD``; a revisit has no payload."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def work(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with read_file(path) as source:
                    for row in read_records(source):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held >= OUT_BYTES:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ship_package(archives.sparkSession)
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(work, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    archives = write_archives(read_corpus(spark, data_dir, "pages"), run_folder(spark, "web_archives"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
