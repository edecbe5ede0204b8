"""Web archives with a two-level capture index.

Pages are written as gzip members of WARC files, so every record can be read on
its own.  The index lists captures by reversed-host URL key.  Its sorted lines
are stored in compressed blocks, and a sparse directory keeps the first key and
the place of every block: a lookup searches the directory, reads one block,
searches it, and reads just the record's range of the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import operator
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import materialized, text_function
from dropzone.session import fresh_folder
from dropzone.sources.tables import read_table

#: Smaller payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
#: Captures in a compressed block of the index.
BLOCK_LINES = 1000
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
PLACE = "key string, page_id bigint, file string, start bigint, length bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

PLACES = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
BLOCKS = pa.schema([("first", pa.string()), ("last", pa.string()), ("index", pa.string()), ("directory", pa.string())])
RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])


def url_key(url: str | None) -> str:
    """Sort key of a URL with the host reversed: ``https://www.Example.com/a?b`` is ``com,example,www)/a?b``.

    Scheme, user, port and fragment are left out; null gives an empty key, and
    text that is no URL stays as it is, in lower case.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return re.sub(r"\s", "", (url or "").lower())
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return re.sub(r"\s", "%20", ",".join(reversed(host.split("."))) + ")" + path.lower())


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, HDFS, S3, ...) and the folder's path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record: the whole response, or a revisit with only its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = re.sub(r"\s", "%20", url or "")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Date: {ARCHIVE_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says: page_id, record_type, refers_to, and its payload's length and digest.

    Length and digest of a response are taken from the stored payload itself.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b": ")[2])
    if headers["WARC-Type"] == "response":
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)

    def page(name: str) -> int | None:
        number = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives under ``folder`` and return the place of each record (``PLACE``).

    ``pages`` has page_id, url and html; other columns are ignored.  Among equal
    payloads of at least ``MIN_SHARED_BYTES`` bytes the one with the smallest
    page_id is stored, and the others refer to it.  A task that is tried again
    writes a new file; only files in the returned list belong to the archive.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where((F.octet_length("payload") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    linked = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        out, name, at = None, f"pages-{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            places = []
            for page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(record(page_id, url, payload, digest, refers_to), 3, mtime=0)
                out.write(member)
                places.append({"key": url_key(url), "page_id": page_id, "file": name, "start": at, "length": len(member)})
                at += len(member)
            yield pa.RecordBatch.from_pylist(places, PLACES)
        if out is not None:
            out.close()

    return materialized(linked.mapInArrow(write, PLACE))


def write_index(places: DataFrame, folder: str) -> DataFrame:
    """Write the sorted capture index under ``folder`` and return its files with their key ranges.

    Each file holds one range of keys as gzip blocks of ``BLOCK_LINES`` lines, and
    has a directory beside it with every block's first key, start and length.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        name = uuid.uuid4().hex
        directory, last, waiting, out = [], "", [], None
        at = 0

        def flush() -> None:
            nonlocal at, out
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}.idx.gz", compression=None)
            block = gzip.compress("\n".join(json.dumps(line) for line in waiting).encode(), 6, mtime=0)
            out.write(block)
            directory.append((waiting[0][0], at, len(block)))
            at += len(block)
            waiting.clear()

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(line)
                last = line[0]
                if len(waiting) == BLOCK_LINES:
                    flush()
        if waiting:
            flush()
        if out is not None:
            out.close()
            with store.open_output_stream(f"{root}/{name}.dir", compression=None) as listing:
                listing.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "last": last, "index": f"{name}.idx.gz", "directory": f"{name}.dir"}], BLOCKS)

    # Keys are compared by code points, in Spark as in Python.
    ordered = places.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "file", "start")
    return materialized(ordered.mapInArrow(write, "first string, last string, index string, directory string"))


class Ranges:
    """Byte ranges of the files in a folder, each file opened once at a time."""

    def __init__(self, folder: str) -> None:
        self.store, self.root = _folder(folder)
        self.name, self.file = None, None

    def read(self, name: str, start: int, length: int) -> bytes:
        if name != self.name:
            self.close()
            self.name, self.file = name, self.store.open_input_file(f"{self.root}/{name}")
        self.file.seek(start)
        return self.file.read(length)

    def whole(self, name: str) -> bytes:
        with self.store.open_input_stream(f"{self.root}/{name}", compression=None) as stream:
            return stream.read()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def captures(block: Callable[[int, int], list[list]], directory: list, key: str) -> Iterator[list[list]]:
    """The index lines of one key, block by block: search the directory, then the blocks that may hold it.

    ``block`` returns the lines of the block that starts at a byte and has some length.
    """
    first = operator.itemgetter(0)
    for _, start, length in directory[max(0, bisect_left(directory, key, key=first) - 1):bisect_right(directory, key, key=first)]:
        lines = block(start, length)
        yield lines[bisect_left(lines, key, key=first):bisect_right(lines, key, key=first)]


def look_up(files: DataFrame, urls: DataFrame, folder: str) -> DataFrame:
    """The archived records (``RECORD``) of every distinct URL in ``urls`` (column url).

    Wanted keys go to the index files that may hold them and are searched there in
    order, so each block is unpacked once.  The records found are then dealt out by
    archive file and read in the order in which they lie there.  URLs without a
    capture give no row; null stands for pages without a URL.
    """
    to_key = text_function(lambda url: url_key(url.decode()), "string", pa.string())
    wanted = urls.select(to_key(F.col("url")).alias("key")).distinct()
    # One small row per index file, of which there are as many as shuffle partitions.
    ranges = sorted(map(tuple, files.select("first", "last", "index", "directory").collect()))
    firsts, lasts = [row[0] for row in ranges], [row[1] for row in ranges]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A key that many pages share may lie in several files."""
        for batch in batches:
            found = [(key, *ranges[i][2:]) for key in batch.column(0).to_pylist() for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.string()) for i in range(3)], ["key", "index", "directory"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Ranges(folder)
        name, directory = None, []

        @lru_cache(maxsize=2)
        def block(start: int, length: int) -> list[list]:
            return [json.loads(line) for line in gzip.decompress(index.read(name, start, length)).split(b"\n")]

        for batch in batches:
            waiting = []
            for key, file, listing in zip(*(column.to_pylist() for column in batch.columns)):
                if file != name:
                    name, directory = file, json.loads(index.whole(listing))
                    block.cache_clear()
                for lines in captures(block, directory, key):
                    waiting += lines
                    if len(waiting) >= BLOCK_LINES:
                        yield places(waiting)
                        waiting = []
            yield places(waiting)

    def places(lines: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([line[i] for line in lines], kind) for i, kind in ((2, pa.string()), (3, pa.int64()), (4, pa.int64()))],
                                          ["file", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = Ranges(folder)
        for batch in batches:
            found = zip(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_pylist([parse_record(zlib.decompress(archive.read(*place), 31)) for place in found], RECORDS)

    # The number of partitions is given because adaptive execution would judge keys and places by their own size,
    # not by that of what is read for them, and merge them.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = wanted.mapInArrow(assign, "key string, index string, directory string").repartition(tasks, "index").sortWithinPartitions("index", "key")
    listed = here.mapInArrow(search, "file string, start bigint, length bigint")
    # Stretches of 16 MB spread a large archive file over several tasks.
    return listed.repartition(tasks, "file", F.shiftright("start", 24)).sortWithinPartitions("file", "start").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive all pages of a data folder, index the archives, and look every page's URL up in them.

    The archives go to ``folder``, or to a new folder under the shared checkpoint
    folder.
    """
    folder = folder or fresh_folder(spark, "archive")
    pages = read_table(spark, base, "pages")
    return look_up(write_index(write_archives(pages, folder), folder), pages, folder)
