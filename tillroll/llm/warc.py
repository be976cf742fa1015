"""Web archives (WARC 1.1): written in parallel, read in byte ranges.

Each record is a gzip member of its own, so an archive can be read from any
record on. A reading task gets a range of bytes. It looks for the gzip magic
number, takes a place for a record's start if the data there unpack to a WARC
header, and reads on from record to record. It owns the records that start in
its range, the last of which may end beyond it.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, open_folder, ship_package, stored

GZIP_MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit of page ``original`` without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    target = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        head |= {"WARC-Refers-To": _name(original), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def starts_record(data: bytes) -> bool:
    """Whether gzip data begin with a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data, 7).startswith(b"WARC/1.")
    except zlib.error:
        return False


def records_in(source, start: int, stop: int, piece: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked records that start in bytes ``start`` to ``stop`` of an archive.

    Data that are no whole record are passed over to the next one.
    """
    size, at, held, held_at = source.size(), start, b"", start

    def data(a: int, n: int) -> bytes:
        nonlocal held, held_at
        if not (held_at <= a and min(a + n, size) <= held_at + len(held)):
            source.seek(a)
            held, held_at = source.read(max(n, piece)), a
        return held[a - held_at : a - held_at + n]

    while at < min(stop, size):
        if not (data(at, 3) == GZIP_MAGIC and starts_record(data(at, 1024))):
            window = data(at + 1, piece)
            found = window.find(GZIP_MAGIC)
            at += 1 + (found if found >= 0 else max(len(window) - 2, 1))
            continue
        unpacker, parts, read = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof and read < size:
                packed = data(read, 1 << 16)
                parts.append(unpacker.decompress(packed))
                read += len(packed)
        except zlib.error:
            pass
        if unpacker.eof:
            yield b"".join(parts)
            at = read - len(unpacker.unused_data)
        else:
            at += 1


def write_archives(pages: DataFrame, folder: str, shared_from: int = 1000, date: str = "2000-01-01T00:00:00Z") -> None:
    """Writes ``page_id, url, html`` as one archive per task.

    The payload is the html in UTF-8, null as empty. Of pages with equal
    payloads of at least ``shared_from`` bytes only the one with the largest
    page_id holds the payload; the others refer to it (equal page_ids: every
    row with that page_id holds it; pages without page_id refer to it too).
    Other columns are ignored; an empty table gives no archive. ``folder`` must
    be open to all executors.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    found = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    copies = (
        found.where(F.octet_length("html") >= shared_from)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND original IS NOT NULL")
    )
    copies = broadcast_if_small(stored(copies.drop("n"), "equal-payloads"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path)
        name, own, sink = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", f"{path}/_writing-{uuid.uuid4().hex}", None
        for batch in batches:
            sink = sink or system.open_output_stream(own)
            for row in batch.to_pylist():
                original = None if row["original"] == row["page_id"] else row["original"]
                packer = zlib.compressobj(4, wbits=31)
                whole = record(row["page_id"], row["url"], row["html"].encode(), row["digest"], original, date)
                sink.write(packer.compress(whole) + packer.flush())
        if sink:
            sink.close()
            system.move(own, f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name]})

    written = found.join(copies, "digest", "left").mapInArrow(write, "file string")
    stored(written, "archive-list")


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 32 << 20) -> DataFrame:
    """The pages in a folder's ``*.warc.gz``, one row per response or revisit.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hex) are of the whole
    payload, also for a revisit, whose own ``payload`` is null. ``refers_to``
    is the page_id that a revisit names. A folder without archives gives no rows.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for task in (row for batch in batches for row in batch.to_pylist()):
            rows, held = [], 0
            with system.open_input_file(f"{path}/{task['file']}") as source:
                for whole in records_in(source, task["start"], task["start"] + range_bytes):
                    head, _, rest = whole.partition(b"\r\n\r\n")
                    warc = fields(head)
                    if warc.get("warc-type") not in ("response", "revisit"):
                        continue
                    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
                    revisit = warc["warc-type"] == "revisit"
                    rows.append(
                        {
                            "page_id": _page_id(warc["warc-record-id"]),
                            "url": warc.get("warc-target-uri"),
                            "record_type": warc["warc-type"],
                            "refers_to": _page_id(warc["warc-refers-to"]) if revisit else None,
                            "payload_bytes": int(fields(http)["content-length"]),
                            "payload_digest": base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex(),
                            "payload": None if revisit else payload,
                        }
                    )
                    held += len(payload)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    system, path = open_folder(folder)
    if not system.get_file_info(path).is_file and system.get_file_info(path).type.name == "NotFound":
        return spark.createDataFrame([], RECORD_SCHEMA)
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    last = F.greatest(F.col("length") - 1, F.lit(0))
    ranges = listed.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.explode(F.sequence(F.lit(0), last, F.lit(range_bytes))).alias("start")
    )
    return ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "start").mapInArrow(read, RECORD_SCHEMA)
