"""Web pages as WARC archives whose records can be read one by one.

Archives often arrive compressed as one gzip stream, so that reading a single
record means inflating everything before it. The normaliser inflates such a
file once, writes every record again as a gzip member of its own, and keeps an
index of where each member lies. Records stream through in small pieces, so
neither the file nor a record has to fit into memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.tables import table_path, work_root

LINE = "\r\n"
PIECE = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = re.compile(rb"<urn:page:(-?[0-9]+)>")

INDEX = "archive string, offset bigint, length bigint, record_id string"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary or string column in upper-case base 32, as WARC headers state it."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write one record per row of ``pages`` to gzip files in the new ``folder``, one stream each.

    ``pages`` needs ``page_id`` (an integer), ``url`` and ``html``; a NULL html
    is an empty payload and a NULL url leaves its header out. Of pages with equal
    payloads of at least ``revisit_from`` bytes, the one with the smallest id is
    written whole and the others as revisits that refer to it. Rows without an id
    are left out, since nothing could refer to them; rows that share an id give a
    record each.

    Only ids and digests are shuffled to find equal payloads.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    digests = rows.where(F.octet_length("payload") >= revisit_from).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()

    def record_id(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id), F.lit(">"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))

    again = F.col("first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        header("Content-Length", F.octet_length("payload")),
        F.lit(LINE),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    records = rows.join(revisits, ["page_id", "digest"], "left").select("*", block.alias("block"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", record_id("page_id")),
        header("WARC-Date", F.lit(date)),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(header("WARC-Profile", F.lit(_PROFILE)), header("WARC-Refers-To", record_id("first")))).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        header("Content-Length", F.octet_length("block")),
        F.lit(LINE),
        F.col("block"),
    )
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", LINE + LINE).text(folder)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class _Inflated:
    """The bytes of a gzip file of one or more members, read forward. A file that ends inside a member is an error."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._gzip, self._rest, self._ready = file, zlib.decompressobj(31), b"", b""
        self._is_open = False

    def _more(self) -> bool:
        while True:
            data = self._rest or self._file.read(PIECE)
            if not data:
                if self._is_open:
                    raise ValueError("the archive ends inside its gzip stream")
                return False
            if self._gzip.eof:
                self._gzip = zlib.decompressobj(31)
            found = self._gzip.decompress(data, PIECE)
            self._is_open = not self._gzip.eof
            self._rest = self._gzip.unconsumed_tail or self._gzip.unused_data
            if found:
                self._ready += found
                return True

    def head(self) -> bytes:
        """All up to and with the next empty line, without line ends before it; empty at the end of the file."""
        at = 0
        while True:
            self._ready = self._ready if at else self._ready.lstrip(b"\r\n")
            end = self._ready.find(b"\r\n\r\n", max(at - 3, 0))
            if end >= 0:
                found, self._ready = self._ready[: end + 4], self._ready[end + 4 :]
                return found
            at = len(self._ready)
            if not self._more():
                if self._ready.strip():
                    raise ValueError("the archive ends inside a record's header")
                return b""

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self._ready and not self._more():
                raise ValueError("the archive ends inside a record")
            found, self._ready = self._ready[:size], self._ready[size:]
            size -= len(found)
            yield found


def _field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*(.*?)[ \t]*\r?$", head)
    return found[1] if found else None


def _split_archives(folder: str, level: int):
    """Rewrite each archive under ``folder`` and yield where its records are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                name = f"{folder}/{hashlib.sha256(uri.encode()).hexdigest()[:24]}.warc.gz"
                source, path = _open(uri)
                target, final = _open(name)
                attempt = f"{final}.{uuid.uuid4().hex}"  # a lost or doubled task never leaves half a file under the final name
                offsets, ids = [0], []
                with source.open_input_stream(path, compression=None) as file, target.open_output_stream(attempt, compression=None) as out:
                    data = _Inflated(file)
                    while head := data.head():
                        member = zlib.compressobj(level, zlib.DEFLATED, 31)
                        out.write(member.compress(head))
                        for piece in data.body(int(_field(head, b"Content-Length") or 0)):
                            out.write(member.compress(piece))
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        offsets.append(out.tell())
                        ids.append((_field(head, b"WARC-Record-ID") or b"").decode("utf-8", "replace"))
                target.move(attempt, final)
                starts = pa.array(offsets[:-1], pa.int64())
                lengths = pa.array([b - a for a, b in zip(offsets, offsets[1:])], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(ids), pa.string()), starts, lengths, pa.array(ids, pa.string())],
                    ["archive", "offset", "length", "record_id"],
                )

    return run


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip archives in ``source`` with one member per record, in the new folder ``target``.

    Returns the index ``(archive, offset, length, record_id)``, which is kept
    beside the archives as the Parquet table ``index``. Every archive is the work
    of one task and streams through it. A broken archive raises an error.
    """
    files = spark.read.format("binaryFile").load(source).select("path")
    archives = f"{target}/archives"
    system, path = _open(archives)
    system.create_dir(path)
    files.mapInArrow(_split_archives(archives, level), INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, file = None, None
    for batch in batches:
        rows = []
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
            if archive != at:
                if file:
                    file.close()
                system, path = _open(archive)
                at, file = archive, system.open_input_file(path)
            file.seek(offset)
            record = zlib.decompress(file.read(length), 31)
            head, _, rest = record.partition(b"\r\n\r\n")
            http, _, payload = rest[: int(_field(head, b"Content-Length") or 0)].partition(b"\r\n\r\n")
            revisit = _field(head, b"WARC-Type") == b"revisit"
            refers_to = _PAGE_ID.fullmatch(_field(head, b"WARC-Refers-To") or b"")
            rows.append(
                {
                    "page_id": int(_PAGE_ID.fullmatch(_field(head, b"WARC-Record-ID"))[1]),
                    "payload_bytes": int(_field(http, b"Content-Length")) if revisit else len(payload),
                    "payload_digest": _field(head, b"WARC-Payload-Digest").removeprefix(b"sha1:").decode()
                    if revisit
                    else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "record_type": "revisit" if revisit else "response",
                    "refers_to": int(refers_to[1]) if refers_to else None,
                }
            )
        types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(types.items())))
    if file:
        file.close()


def read_archived_pages(index: DataFrame) -> DataFrame:
    """Read every record of ``index`` by its offset: ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    The digest and size of a response are those of the payload that was read; a
    revisit has no payload and states those of the page it refers to.
    """
    return index.select("archive", "offset", "length").sortWithinPartitions("archive", "offset").mapInArrow(_read_records, RECORD)


def pages_through_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives, normalised, and read back record by record."""
    folder = work_root(spark, "web_archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), f"{folder}/streams")
    index = normalise_archives(spark, f"{folder}/streams", f"{folder}/normal")
    # Index rows are tiny, so the scan would put those of many archives into one task.
    return read_archived_pages(index.repartition(4 * spark.sparkContext.defaultParallelism, "archive", F.floor(F.col("offset") / (4 * PIECE))))
