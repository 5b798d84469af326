"""Web archives: write pages as WARC records, index the captures by URL, and read records back.

Tasks write archive files to shared storage, one compressed member per record.
The index has two levels.  Captures are sorted by URL key (host labels reversed,
then the path) and packed into compressed blocks; a sparse directory keeps the
first key of each block.  A lookup searches the directory, unpacks one block and
reads only the record's bytes from its archive.  The block size grows with the
number of captures, so the directory never exceeds a fixed number of entries.

An archive file counts only through the captures that its task returned, so files
of failed task attempts are never read.
"""

from __future__ import annotations

import base64
import bisect
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.storage import run_table, shared_path

#: Entries in the directory at most, and captures in a block at least.
DIRECTORY_ENTRIES = 100_000
BLOCK_CAPTURES = 3_000
_FILE_BYTES = 256_000_000
_CAPTURE = "url_key string, page_id long, file string, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host labels, then everything after the host; null becomes empty."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))


def _record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of the full payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_id(urn: str) -> int | None:
    """The id in ``<urn:page:7>``; None for a page without one."""
    return None if urn == "<urn:page:None>" else int(urn[10:-1])


def parse_record(data: bytes) -> dict:
    """The fields of ``_RECORD`` from a record's uncompressed bytes; digest and size of a
    response are computed from its payload, those of a revisit are the recorded ones."""
    import hashlib

    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    out = {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"]}
    if out["record_type"] == "revisit":
        size = int(http.decode().rpartition("Content-Length: ")[2])
        return out | {"refers_to": _page_id(fields["WARC-Refers-To"]), "payload_digest": fields["WARC-Payload-Digest"][5:], "payload_bytes": size, "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return out | {"refers_to": None, "payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def write_archives(pages: DataFrame, date: str, revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page and return the captures: (url_key, page_id, file, offset, length).

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest id keeps the payload and the others refer to it.  A null html counts as
    an empty payload, and a null URL as an empty one.  ``date`` is the records' WARC date.
    """
    folder = shared_path(pages.sparkSession, "archives", uuid.uuid4().hex)
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size"))
    copies = pages.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = run_table(copies, "equal-payloads")
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    records = pages.join(copies, "sha1", "left").withColumn("refers_to", refers)
    records = records.select("page_id", "url", "sha1", "size", "refers_to", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), url_key(F.col("url")).alias("url_key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        file = name = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if file is None or file.tell() > _FILE_BYTES:
                    if file is not None:
                        file.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = store.open_output_stream(f"{place}/{name}", compression=None)
                payload = row["html"].encode() if row["html"] is not None else None
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = packer.compress(_record(row["page_id"], row["url"], payload, digest, row["size"], row["refers_to"], date)) + packer.flush()
                found.append((row["url_key"], row["page_id"], f"{folder}/{name}", file.tell(), len(data)))
                file.write(data)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["url_key", "page_id", "file", "offset", "length"]) if found else batch.slice(0, 0)
        if file is not None:
            file.close()

    return run_table(records.mapInArrow(write, _CAPTURE), "captures")


def build_index(captures: DataFrame) -> DataFrame:
    """The index: (first_key, last_key, block), one row per compressed block of sorted captures."""
    size = max(BLOCK_CAPTURES, -(-captures.count() // (DIRECTORY_ENTRIES // 2)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[dict] = []

        def block(rows: list[dict]) -> pa.RecordBatch:
            data = zlib.compress("\n".join(json.dumps(x) for x in rows).encode())
            return pa.RecordBatch.from_pylist([{"first_key": rows[0]["url_key"], "last_key": rows[-1]["url_key"], "block": data}])

        for batch in batches:
            lines += batch.to_pylist()
            while len(lines) >= size:
                yield block(lines[:size])
                lines = lines[size:]
        if lines:
            yield block(lines)

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return run_table(ordered.mapInArrow(pack, "first_key string, last_key string, block binary"), "capture-index")


def _unpack(block: bytes) -> Iterator[dict]:
    return map(json.loads, zlib.decompress(block).decode().split("\n"))


def all_captures(index: DataFrame) -> DataFrame:
    """Every capture in the index."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield pa.RecordBatch.from_pylist(list(_unpack(block.as_py())))

    return index.select("block").mapInArrow(unpack, _CAPTURE)


def find_captures(index: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """The captures of the given URLs.

    The directory of first and last keys, whose size is bounded, goes to every
    task.  Each distinct URL is searched there, and only blocks that can hold one
    are unpacked.
    """
    numbered = index.select("first_key", "last_key", F.xxhash64("first_key", "last_key", "block").alias("block_id"), "block")
    directory = sorted((x["first_key"], x["last_key"], x["block_id"]) for x in numbered.drop("block").collect())
    firsts, lasts = [x[0] for x in directory], [x[1] for x in directory]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, directory[i][2]) for key in batch.column("url_key").to_pylist() for i in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64())], ["url_key", "block_id"])

    keys = urls.select(url_key(F.col(url_col)).alias("url_key")).distinct()
    wanted = keys.mapInArrow(search, "url_key string, block_id long")
    held = all_captures(numbered.join(wanted.select("block_id").distinct(), "block_id", "left_semi"))
    return held.join(keys, "url_key", "left_semi")


def read_records(captures: DataFrame) -> DataFrame:
    """The records of the captures, each by one range read; columns of ``_RECORD``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            rows, held = [], 0
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    name = capture["file"]
                    store, place = pa.fs.FileSystem.from_uri(name)
                    file = store.open_input_file(place)
                rows.append(parse_record(zlib.decompress(file.read_at(capture["length"], capture["offset"]), 31)))
                held += capture["length"]
                if held > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in _RECORD.split(", "))])
    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)
