"""WARC archives of web pages with a two-level index of captures.

:func:`write_archive` stores each page as a compressed WARC record.  Pages with equal
contents are stored once: the one with the largest id is a ``response``, the others are
``revisit`` records that refer to it.

The index has two levels.  Its lines, one per capture, are sorted by the URL with the host
reversed (``com,example,blog)/path``), so captures of a site stand together, and are cut into
compressed blocks of ``BLOCK_LINES``.  Every index file ends with the sparse directory of its
blocks: their first and last keys and places.  The table that :func:`write_archive` returns has
one row per index file.  A lookup searches the files and then a file's directory by halves,
reads the blocks that may list the URL, and then only the wanted records' bytes.

Defined cases: null contents are empty; a null URL has an empty key; pages of one URL are kept
apart by their id; an empty table gives an empty directory; other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.storage import locate, read_range
from wxspark.session import checkpoint_frame

BLOCK_LINES = 3000
#: Compressed bytes of records that a task unpacks at a time; a larger record stands alone.
BATCH_BYTES = 8 << 20

RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_DIRECTORY = "first_key string, last_key string, file string, offset bigint, length bigint, n_blocks bigint, n_lines bigint"
_WANTED = "file string, offset bigint, length bigint, url string"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, port, path and query, in lower case but for the path."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host, port = ",".join(reversed((parts.hostname or "").split("."))), parts.port
    except ValueError:
        return url
    return f"{host}{f':{port}' if port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit keeps the headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {json.dumps(url)[1:-1]}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(raw: bytes) -> tuple:
    """A record as a row of :data:`RECORDS`."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1])
    kind, size = fields["WARC-Type"], int(http.rsplit(b": ", 1)[1])
    refers_to = number("WARC-Refers-To") if kind == "revisit" else None
    url = json.loads(f'"{fields["WARC-Target-URI"]}"')
    return number("WARC-Record-ID"), url, kind, refers_to, size, fields["WARC-Payload-Digest"][5:], payload if refers_to is None else None


def _archive_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Appends each task's pages to one archive and gives the place of every record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(folder)
        system.create_dir(root, recursive=True)
        name, sink, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            sink = sink or system.open_output_stream(f"{root}/{name}", compression=None)
            places = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                raw = record_bytes(page_id.as_py(), url.as_py() or "", (html.as_py() or "").encode(), refers_to.as_py())
                sink.write(raw)
                places.append((url_key(url.as_py()), page_id.as_py(), f"{folder}/{name}", offset, len(raw)))
                offset += len(raw)
            columns = zip(*places) if places else [()] * 5
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "page_id", "file", "offset", "length"])
        if sink:
            sink.close()

    return write


def _packed(rows: list) -> bytes:
    return gzip.compress("\n".join(map(json.dumps, rows)).encode(), 6, mtime=0)


def _unpacked(file: str, offset: int, length: int) -> list[list]:
    return [json.loads(x) for x in gzip.decompress(read_range(file, offset, length)).decode().split("\n")]


def _index_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes a task's sorted captures as compressed blocks, then their directory, and says where that stands."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.cdx.gz"
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        block = list(islice(lines, BLOCK_LINES))
        if not block:
            return
        blocks, offset, n_lines = [], 0, 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as sink:
            while block:
                raw = _packed(block)
                sink.write(raw)
                blocks.append((block[0][0], block[-1][0], offset, len(raw)))
                offset, n_lines = offset + len(raw), n_lines + len(block)
                block = list(islice(lines, BLOCK_LINES))
            raw = _packed(blocks)
            sink.write(raw)
        row = (blocks[0][0], blocks[-1][1], f"{folder}/{name}", offset, len(raw), len(blocks), n_lines)
        yield pa.RecordBatch.from_pylist([dict(zip([x.split()[0] for x in _DIRECTORY.split(", ")], row))])

    return write


def write_archive(pages: DataFrame, folder: str, min_payload_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder`` and return the directory.

    Pages without ``page_id`` cannot be referred to and are left out.  Contents under
    ``min_payload_bytes`` are never stored as revisits.
    """
    rows = pages.filter("page_id is not null").select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    content = F.sha1(F.encode("html", "UTF-8"))
    long = F.octet_length("html") >= min_payload_bytes
    copies = rows.filter(long).select("page_id", content.alias("content")).groupBy("content")
    copies = copies.agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    marked = rows.withColumn("content", F.when(long, content)).join(copies, "content", "left")
    marked = marked.select("page_id", "url", "html", F.when(F.col("page_id") != F.col("kept"), F.col("kept")).alias("refers_to"))
    capture = "key string, page_id bigint, file string, offset bigint, length bigint"
    captures = checkpoint_frame(marked.mapInArrow(_archive_writer(f"{folder}/records"), capture))
    index = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return checkpoint_frame(index.mapInArrow(_index_writer(f"{folder}/index"), _DIRECTORY))


def _records(lines: list[list]) -> Iterator[pa.RecordBatch]:
    """The records that index lines point at, some ``BATCH_BYTES`` at a time; each file is opened once."""
    by_file = defaultdict(list)
    for _, _, file, offset, length in lines:
        by_file[file].append((offset, length))
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [x.split()[0] for x in RECORDS.split(", ")]
    batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    for file, places in by_file.items():
        system, name = locate(file)
        with system.open_input_file(name) as source:
            rows, size = [], 0
            for offset, length in sorted(places):
                if rows and size + length > BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
                rows.append(parse_record(source.read_at(length, offset)))
                size += length
            yield batch(rows)


def _read_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the wanted URLs of index blocks, or of whole blocks where the URL is null.

    Rows come sorted by block, so each block is unpacked once.
    """
    place, lines = None, []
    for batch in batches:
        for own, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:3]):
            if own != place:
                place, lines = own, _unpacked(*own)
            urls = [row[3] for row in rows]
            if None in urls:
                yield from _records(lines)
                continue
            keys, names = set(map(url_key, urls)), pa.array(urls, pa.string())
            for records in _records([x for x in lines if x[0] in keys]):
                yield records.filter(pc.is_in(records.column("url"), names))


def _read_blocks(wanted: DataFrame, n_blocks: int) -> DataFrame:
    """Read ``wanted`` index blocks in many tasks, however few bytes the list of them has."""
    n_tasks = max(1, min(n_blocks, int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    placed = wanted.repartition(n_tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(_read_wanted, RECORDS)


def read_archive(directory: DataFrame) -> DataFrame:
    """Every record of an archive, read back through its index."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _unpacked(row["file"], row["offset"], row["length"])
                yield pa.RecordBatch.from_pylist(
                    [{"file": row["file"], "offset": x[2], "length": x[3], "url": None} for x in found],
                    pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string())]),
                )

    n_blocks = directory.agg(F.coalesce(F.sum("n_blocks"), F.lit(0))).first()[0]
    return _read_blocks(directory.mapInArrow(blocks, _WANTED), n_blocks)


def _overlapping(entries: list, last_keys: list[str], key: str) -> Iterator:
    """The entries, sorted and starting with their first key, whose range of keys holds ``key``."""
    at = bisect_left(last_keys, key)
    while at < len(entries) and entries[at][0] <= key:
        yield entries[at]
        at += 1


def look_up(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """The records of the distinct ``urls`` (column ``url``), by binary search of the directory.

    Tasks hold the list of index files, one entry for each task that wrote the index, and one
    file's directory at a time: URLs are range-partitioned and sorted by key, so they meet the
    files in order.  The blocks found are then spread over tasks, so a URL with very many
    captures is read by many.
    """
    files = sorted(tuple(r) for r in directory.collect())
    shared = directory.sparkSession.sparkContext.broadcast(files)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(x) for x in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), batch.column("url")], ["key", "url"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_keys, opened = [x[1] for x in shared.value], lru_cache(maxsize=2)(_unpacked)
        block_keys = lru_cache(maxsize=2)(lambda *place: [x[1] for x in opened(*place)])
        for batch in batches:
            found = [
                (place[0], block[2], block[3], url)
                for key, url in zip(batch.column("key").to_pylist(), batch.column("url").to_pylist())
                for _, _, *place, _, _ in _overlapping(shared.value, last_keys, key)
                for block in _overlapping(opened(*place), block_keys(*place), key)
            ]
            columns = zip(*found) if found else [()] * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "offset", "length", "url"])

    wanted = urls.select("url").filter("url is not null").distinct().mapInArrow(keyed, "key string, url string")
    in_order = wanted.repartitionByRange("key", "url").sortWithinPartitions("key")
    return _read_blocks(in_order.mapInArrow(search, _WANTED), sum(x[5] for x in files))
