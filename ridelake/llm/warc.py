"""Write pages as WARC archives and read archives back, damaged ones included.

Every record is a gzip member of its own. The reader checks each record; where
a check fails it searches for the next valid member or version line, goes on
from there and reports the bytes in between.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.relational import checked_broadcast, reliable_checkpoint

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_RECORD = ("file string, offset long, length long, problem string, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row into a new folder; every input partition gives one archive.

    The payload is the page in UTF-8, NULL counting as empty. Of equal payloads
    of ``least_bytes`` or more, the one with the smallest id is stored as a
    response and the others as revisits of it, without the payload. Record ids
    are ``urn:page:<id>``; rows with a NULL id or url lack that header.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(checked_broadcast(reliable_checkpoint(repeated)), "digest", "left").withColumn(
        "refers_to", F.when(F.col("id") != F.col("first"), F.col("first")))
    records = rows.select(F.col("id").cast("string").alias("id"), "url", "html", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    # A gzip member of less than 16 MB ends with a zero byte, which the text sink writes as its separator.
    members = records.mapInArrow(_packer(date), "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, and a row for every stretch that could not be read.

    Files may be plain or compressed by record. ``problem`` is NULL for records;
    otherwise ``offset`` and ``length`` give the quarantined bytes and the
    other columns are NULL. A revisit has the size and digest of the payload it
    refers to. A file is read by one task, so archives should stay well below
    Spark's limit of 2 GB a file. ``payloads=False`` leaves that column NULL.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_reader(payloads), _RECORD)


def pack_record(page_id: str | None, url: str | None, html: str, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member."""
    body = html.encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + body
    fields = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        fields.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return _gzip(b"WARC/1.1\r\n" + "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """Offset, length, problem and content of each record, and of each gap between valid records."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            end, record = _read_at(data, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            found = [p for p in (data.find(_MEMBER, at + 1), data.find(_VERSION, at + 1)) if p >= 0]
            at = min(found, default=len(data))
            continue
        if gap is not None:
            yield gap, at - gap, problem, {}
            gap = None
        if record is not None:
            yield at, end - at, None, record
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, {}


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


_EMPTY_MEMBER = _gzip(b"")


def _packer(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                members = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    member = pack_record(page_id, url, html, digest, refers_to, date)
                    # The separator supplies the last byte; a larger member gets an empty one behind it that ends in zero.
                    members.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    return run


def _reader(payloads: bool):
    names = [f.split(" ")[0] for f in _RECORD.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(f.split(" ")[0], types[f.split(" ")[1]]) for f in _RECORD.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, rows = batch.column("path")[i].as_py(), []
                for offset, length, problem, record in salvage(batch.column("content")[i].as_py()):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append({"file": file, "offset": offset, "length": length, "problem": problem, **record})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    assert names == schema.names
    return run


def _read_at(data: bytes, at: int) -> tuple[int, dict | None]:
    """The end and content of the record at a place; None for an empty member."""
    if data.startswith(_VERSION, at):
        return _parse(data, at)
    if not data.startswith(_MEMBER, at):
        raise ValueError("neither a gzip member nor a version line")
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            if end >= len(data):
                raise ValueError("member is cut off")
            parts.append(unpacker.decompress(data[end : end + 8192]))
            end += 8192
    except zlib.error as error:
        raise ValueError("member is damaged") from error
    end = min(end, len(data)) - len(unpacker.unused_data)
    block = b"".join(parts)
    if not block:
        return end, None
    stop, record = _parse(block, 0)
    if stop != len(block):
        raise ValueError("member holds more than a record")
    return end, record


def _parse(data: bytes, at: int) -> tuple[int, dict]:
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise ValueError("header does not end")
    fields = {}
    for line in data[at:stop].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without a colon")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = fields.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    end = stop + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block, kind = data[stop + 4 : end], fields.get("warc-type")
    payload, size = block, len(block)
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if kind == "revisit" and sizes and sizes[0].strip().isdigit() else len(payload)
    method, _, told = fields.get("warc-payload-digest", "").partition(":")
    digest = told if kind == "revisit" else sha256(payload).hexdigest()
    if method == "sha256" and told.lower() != digest.lower():
        raise ValueError("payload differs from its digest")
    return end + 4, {"record_type": kind, "record_id": _bare(fields.get("warc-record-id")), "target_uri": fields.get("warc-target-uri"),
                     "refers_to": _bare(fields.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
                     "payload": None if kind == "revisit" else payload}


def _bare(uri: str | None) -> str | None:
    return None if uri is None else uri.strip("<>").removeprefix("urn:page:")
