"""Web pages as WARC archives with a capture index, and reading captures back through it.

Archives are ``.warc.gz`` style files: one gzip member per record.  Spark's text
writer puts them on any file system; an empty gzip member takes the place of the
line separator, which readers pass over.  The index has two levels.  Entries,
sorted by the address with its host reversed so that sites stand together, are
packed into compressed blocks; a small directory holds the first and last key of
each block.  A lookup finds the block in the directory, searches it by halves
and reads only the record's own bytes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import stored, with_likely
from starling.session import scratch_root
from starling.sources.tables import read_table

GZIP = 31  # zlib's window size and flag for gzip members
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000030300") + bytes(8)
ADDRESS = regex.compile(r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)((?::\d+)?)([^#]*)")
SMALL = 100
RECORDS_PER_FILE = 2000
ENTRIES_PER_BLOCK = 300
INDEX = "first_key string, last_key string, entries int, block binary"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """``http://a.example.org/x?y#z`` as ``org,example,a)/x?y``; what is no such address stays as it is."""
    found = ADDRESS.match(url or "")
    key = f"{','.join(reversed(found[1].lower().split('.')))}{found[2]}){found[3] or '/'}" if found else url or ""
    return regex.sub(r"\s", lambda blank: f"%{ord(blank[0]):02X}", key)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, original: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if original is not None else http + html
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else regex.sub(r"[\r\n]", "", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8, empty for null.  Of equal payloads of 100
    bytes or more only that of the smallest ``page_id`` is stored; the others
    are revisit records that name it.  Repeated rows are written each time.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("digest", F.sha2("html", 256))
    originals = (
        rows.where(F.octet_length("html") >= SMALL)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
        .drop("copies")
    )
    originals = stored(originals, "repeated-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                original = None if row["original"] == row["page_id"] else row["original"]
                record = _record(row["page_id"], row["url"], row["html"], row["digest"], original, date)
                yield pa.RecordBatch.from_arrays([pa.array([_gzip(record)], pa.binary())], ["record"])

    # Only pages whose payload may occur again need the join; the others' html stays where it is read.
    marked = with_likely(rows, originals, "digest", "repeated")
    repeated = marked.where("repeated").drop("repeated").join(originals, "digest", "left")
    single = marked.where("NOT repeated").drop("repeated").withColumn("original", F.lit(None).cast("long"))
    (
        repeated.unionByName(single)
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


class Capture(NamedTuple):
    """A record read from an archive; a revisit has its own digest and size but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None

    @classmethod
    def parse(cls, record: bytes) -> Capture:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        page = [fields.get(f, "").removeprefix("<urn:page:").rstrip(">") for f in ("WARC-Record-ID", "WARC-Refers-To")]
        own, original = (int(p) if p else None for p in page)
        if fields["WARC-Type"] == "revisit":
            size, digest, payload = int(http.rpartition(b" ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
        else:
            size, digest = len(payload), sha256(payload).hexdigest()
        return cls(own, fields.get("WARC-Target-URI"), fields["WARC-Type"], original, size, digest, payload)


def _members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and data of each record in an archive."""
    at = 0
    while at < len(content):
        if content.startswith(EMPTY_MEMBER, at):
            at += len(EMPTY_MEMBER)
            continue
        reader = zlib.decompressobj(GZIP)
        parts, start = [], at
        while not reader.eof:
            parts.append(reader.decompress(content[at : at + 65536]))
            at += 65536
        at = min(at, len(content)) - len(reader.unused_data)
        yield start, at - start, b"".join(parts)


def build_index(spark: SparkSession, archives: str) -> DataFrame:
    """The capture index of a folder of archives: compressed blocks of sorted entries with their key ranges."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path", "content")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                name, entries = path.rpartition("/")[2], []
                for offset, length, record in _members(content.as_py()):
                    target = regex.search(rb"\r\nWARC-Target-URI: ([^\r]*)", record.partition(b"\r\n\r\n")[0])
                    entries.append((url_key(target and target[1].decode()), name, offset, length))
                types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
                columns = zip(*entries) if entries else [[]] * len(types)
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "file", "offset", "length"])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[str, str]] = []

        def block(lines: list[tuple[str, str]]) -> pa.RecordBatch:
            data = zlib.compress("\n".join(line for _, line in lines).encode())
            row = {"first_key": lines[0][0], "last_key": lines[-1][0], "entries": len(lines), "block": data}
            return pa.RecordBatch.from_pylist([row], pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("entries", pa.int32()), ("block", pa.binary())]))

        for batch in batches:
            waiting += [(r["key"], f"{r['key']} {r['file']} {r['offset']} {r['length']}") for r in batch.to_pylist()]
            while len(waiting) >= ENTRIES_PER_BLOCK:
                yield block(waiting[:ENTRIES_PER_BLOCK])
                waiting = waiting[ENTRIES_PER_BLOCK:]
        if waiting:
            yield block(waiting)

    entries = stored(files.mapInArrow(scan, "key string, file string, offset long, length long"), "captures")
    order = ["key", "file", "offset"]
    return stored(entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compress, INDEX), "capture-index")


def _entries(block: bytes) -> list[list[str]]:
    return [line.split(" ") for line in zlib.decompress(block).decode().split("\n")]


def find_captures(spark: SparkSession, archives: str, index: DataFrame, url: str) -> list[Capture]:
    """All captures of one address, reading one or a few index blocks and the records' own bytes."""
    key = url_key(url)
    found = []
    for row in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("block").toLocalIterator():
        entries = _entries(row["block"])
        for own, file, offset, length in entries[bisect_left(entries, [key]) :]:
            if own != key:
                break
            found.append(Capture.parse(zlib.decompress(_read_range(spark, f"{archives}/{file}", int(offset), int(length)), GZIP)))
    return found


def _read_range(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_captures(spark: SparkSession, archives: str, index: DataFrame) -> DataFrame:
    """Every capture that the index lists, each cut out of its archive by offset and length."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [entry for block in batch["block"].to_pylist() for entry in _entries(block)]
            columns = [[r[1] for r in rows], [int(r[2]) for r in rows], [int(r[3]) for r in rows]]
            types = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "offset", "length"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, spans in zip(batch["content"], batch["spans"].to_pylist()):
                data = content.as_py()
                for some in range(0, len(spans), 100):
                    records = [data[s["offset"] : s["offset"] + s["length"]] for s in spans[some : some + 100]]
                    rows = [Capture.parse(zlib.decompress(record, GZIP))._asdict() for record in records]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORDS.split(", "))])
    spans = index.select("block").mapInArrow(unpack, "file string, offset long, length long")
    by_file = spans.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("spans"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives)
    contents = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return contents.join(by_file, "file").select("content", "spans").mapInArrow(cut, RECORDS)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, index the archives and report every capture as read back."""
    archives = scratch_root(spark, "archives")
    write_archives(read_table(spark, base, "pages"), archives)
    captures = read_captures(spark, archives, build_index(spark, archives))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
