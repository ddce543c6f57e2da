"""WARC archives with a two-level capture index.

``write_archives`` stores each page as a gzipped WARC record. Tasks write one archive each to a
shared folder and return where every record lies; an archive of a failed attempt is never
referred to. Records whose payload equals that of an earlier page become revisits.

``build_index`` sorts captures by URL key (host reversed, then path) and packs them into
compressed blocks; a sparse directory holds one row per block. ``read_captures`` finds a key by
binary search in the directory, reads that block, searches it, and reads the record's byte range.

Folders are opened with ``pyarrow.fs``, so they may be on any shared file system it knows.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.sources.tables import checkpoint_dir, materialize

#: Payloads shorter than this are stored each time.
LEAST_SHARED = 100
#: Captures in one block of the index.
BLOCK = 3000
#: Stored bytes that one task reads back.
TASK_BYTES = 8 << 20
#: Rows that share a payload are spread over this many keys when they look for its first page.
SALTS = 32


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then the rest, without scheme; empty for null."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:www\.)?", "")
    host = F.regexp_extract(bare, r"^[^/?#:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare)))


def find_copies(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest``, ``size`` and ``refers_to``: the least page_id with
    the same payload, where that is another page and the payload is long enough."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.withColumn("digest", F.sha2(payload, 256)).withColumn("size", F.length(payload).cast("long"))
    firsts = pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select(F.col("digest").alias("_digest"), "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salted = pages.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS)))
    joined = salted.join(firsts, (salted["digest"] == firsts["_digest"]) & (salted["salt"] == firsts["_salt"]), "left")
    other = (F.col("size") >= LEAST_SHARED) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return joined.withColumn("refers_to", F.when(other, F.col("first"))).drop("_digest", "_salt", "salt", "first")


def record(row: dict) -> bytes:
    """One gzipped WARC record. A revisit holds no payload, only its digest and size."""
    kind = "response" if row["refers_to"] is None else "revisit"
    body = (row["html"] or "").encode("utf-8", "surrogatepass") if kind == "response" else b""
    head = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Target-URI": "".join((row["url"] or "").split()), "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "X-Payload-Length": row["size"], "Content-Length": len(body),
    }
    if kind == "revisit":
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (as from ``find_copies``) under ``folder``, an existing shared
    folder; returns (key, archive, start, length). Repeated rows are stored each time."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        found: list[dict] = []
        for batch in batches:
            out = out or store.open_output_stream(name, compression=None)
            for row in batch.to_pylist():
                data = record(row)
                out.write(data)
                found.append({"key": row["key"], "archive": name, "start": at, "length": len(data)})
                at += len(data)
        if out:
            out.close()  # only whole archives are named
            yield pa.RecordBatch.from_pylist(found)

    key = F.concat(url_key(F.col("url")), F.lit(" "), F.coalesce(F.col("page_id").cast("string"), F.lit("-")))
    rows = pages.select(key.alias("key"), "page_id", "url", "html", "digest", "size", "refers_to")
    return materialize(rows.mapInArrow(write, "key string, archive string, start bigint, length bigint"))


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks under ``folder``; returns the directory (first, last, index, start, length)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, out, rows = f"{root}/{uuid.uuid4().hex}.idx", 0, None, []
        directory: list[dict] = []

        def flush() -> None:
            nonlocal at, out
            out = out or store.open_output_stream(name, compression=None)
            data = zlib.compress("\n".join(json.dumps([r["key"], r["archive"], r["start"], r["length"]]) for r in rows).encode())
            out.write(data)
            directory.append({"first": rows[0]["key"], "last": rows[-1]["key"], "index": name, "start": at, "length": len(data)})
            at += len(data)
            rows.clear()

        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                if len(rows) >= BLOCK:
                    flush()
        if rows:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(directory)

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return materialize(ordered.mapInArrow(pack, "first string, last string, index string, start bigint, length bigint"))


def read_captures(keys: DataFrame, directory: DataFrame, folder: str, most_blocks: int = 200_000) -> DataFrame:
    """(key, headers, payload) of every capture of each distinct value in the column ``key`` of ``keys``.

    The directory goes to every task; it has one row per block, and one of more than
    ``most_blocks`` is searched in parts.
    """
    tasks = stored_bytes(keys.sparkSession, folder) // TASK_BYTES + 1  # keys are small, what they name isn't
    wanted = keys.select("key").where("key is not null").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key")
    parts, part = [], []
    for row in directory.orderBy("first").toLocalIterator():
        part.append((row["last"], row["first"], row["index"], row["start"], row["length"]))
        if len(part) == most_blocks:
            parts, part = [*parts, part], []
    found = [_search(wanted, p, folder) for p in [*parts, part]]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(wanted: DataFrame, blocks: list[tuple], folder: str) -> DataFrame:
    shared = wanted.sparkSession.sparkContext.broadcast(blocks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        blocks, opened, held, lines = shared.value, {}, None, []

        def fetch(path: str, start: int, length: int) -> bytes:
            if path not in opened:
                if len(opened) >= 256:
                    opened.pop(next(iter(opened))).close()
                opened[path] = store.open_input_file(path)
            return opened[path].read_at(length, start)

        for batch in batches:
            rows: list[dict] = []
            size = 0
            for key in batch["key"].to_pylist():
                b = bisect.bisect_left(blocks, (key,))
                while b < len(blocks) and blocks[b][1] <= key:  # a repeated key may go on in the next block
                    if held != b:
                        held, lines = b, [json.loads(x) for x in zlib.decompress(fetch(*blocks[b][2:])).split(b"\n")]
                    for line in lines[bisect.bisect_left(lines, [key]) :]:
                        if line[0] != key:
                            break
                        headers, payload = parse(fetch(*line[1:]))
                        rows.append({"key": key, "headers": list(headers.items()), "payload": payload})
                        size += len(payload)
                    b += 1
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    return wanted.mapInArrow(read, "key string, headers map<string,string>, payload binary")


def stored_bytes(spark, folder: str) -> int:
    """Size of all files under ``folder``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(at).getLength()


def new_folder(spark) -> str:
    """A new folder for archives under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(at)
    return system.makeQualified(at).toString().replace("file:/", "file:///", 1) if system.getScheme() == "file" else system.makeQualified(at).toString()
