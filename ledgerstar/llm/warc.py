"""WARC archives: write pages as gzip members, and read archives back even where they are damaged.

Writing: one record per page, its payload the page's bytes. Of pages with
equal payloads the one with the largest id is stored as ``response``; the
others become ``revisit`` records that name it. Only digests are shuffled to
find the copies, and a partition streams its records into files of bounded size.

Reading: every record is checked (gzip checksum, version line, length, payload
digest). After a failed check the reader searches for the next gzip member or
version line that starts a good record, goes on from there, and reports
the skipped bytes as a gap.

Every record has an id of its own and the date it was written for. The page's id stands
in ``X-Page-Id``, and a revisit names the stored page in ``X-Refers-To-Page-Id`` and by its
address and date.

A null payload counts as empty. Repeated rows each get a record. An empty
table gives no archive and an empty result. Rows whose id is null are kept;
their record carries an empty page id.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared_files import new_file, open_input, open_output, prepare
from ledgerstar.session import run_folder

VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
FILE_BYTES = 64 << 20
READ_BYTES = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, path string, at long"
GAPS = "path string, start long, end long, reason string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _address(url: str | None) -> str:
    return re.sub(r"\s", "%20", url or "")


def _record(page_id, url, payload: bytes, refers_to, refers_to_url, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    block = HTTP_HEAD + payload if refers_to is None else b""
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_address(url)}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"X-Payload-Length: {len(payload)}",
             f"X-Page-Id: {'' if page_id is None else page_id}"]
    if refers_to is not None:
        lines += [f"X-Refers-To-Page-Id: {refers_to}", f"WARC-Refers-To-Target-URI: {_address(refers_to_url)}",
                  f"WARC-Refers-To-Date: {date}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return VERSION + head + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_part(folder: str, level: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, size, records, made = None, "", 0, 0, []
        for batch in batches:
            for page_id, url, html, refers_to, refers_to_url in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    uri, size, records = new_file(folder, ".warc.gz"), 0, 0
                    out = open_output(uri)
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                record = _record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), refers_to_url.as_py(), date)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    made.append((uri, size, records))
        if out is not None:
            out.close()
            made.append((uri, size, records))
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made)], names=["path", "bytes", "records"])
    return write


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, level: int = 1, date: dt.datetime | None = None) -> DataFrame:
    """``pages``: (page_id, url, html). Writes archives below the shared folder and returns one
    row per file: path, bytes, records. Equal payloads shorter than ``min_revisit_bytes`` are all stored.
    ``date`` is the time in UTC that the records carry, by default the present one."""
    spark = pages.sparkSession
    prepare(spark)
    folder = run_folder(spark, "warc")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1(F.col("html").cast("binary")))
    seen = pages.select("page_id", "url", "sha", F.octet_length("html").alias("size"))
    kept = seen.filter(F.col("size") >= min_revisit_bytes).groupBy("sha").agg(
        F.max(F.struct("page_id", "url")).alias("stored"), F.count("*").alias("n")).filter("n > 1")
    kept = kept.select("sha", F.col("stored.page_id").alias("refers_to"), F.col("stored.url").alias("refers_to_url"))
    again = (seen.select("page_id", "sha").join(kept, "sha").filter(F.col("page_id") < F.col("refers_to"))
                 .select("page_id", "sha", "refers_to", "refers_to_url").distinct())
    # An id may come with several payloads, of which only some have copies.
    rows = pages.join(again, ["page_id", "sha"], "left").select("page_id", "url", "html", "refers_to", "refers_to_url")
    written = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    made = rows.mapInArrow(_write_part(folder, level, written), "path string, bytes long, records long")
    made.write.parquet(f"{folder}/files")
    return spark.read.schema("path string, bytes long, records long").parquet(f"{folder}/files")


class _Window:
    """The bytes of a file from some place on, read piece by piece."""

    def __init__(self, stream, size: int):
        self.stream, self.size, self.at, self.held = stream, size, 0, b""

    def seek(self, at: int) -> None:
        if self.at <= at <= self.at + len(self.held):
            self.held = self.held[at - self.at:]
        else:
            self.held = b""
        self.at = at

    def more(self) -> bool:
        place = self.at + len(self.held)
        if place >= self.size:
            return False
        self.stream.seek(place)
        self.held += self.stream.read(min(READ_BYTES, self.size - place))
        return True

    def find_start(self, begin: int) -> int:
        """Place of the next gzip member or version line at or after ``begin``, or the file's end."""
        self.seek(begin)
        while True:
            found = [i for i in (self.held.find(MEMBER), self.held.find(b"WARC/1.")) if i >= 0]
            if found:
                return self.at + min(found)
            keep = max(0, len(self.held) - 8)
            self.seek(self.at + keep)
            if not self.more():
                return self.size


def _parse(record: bytes, whole: bool) -> tuple[dict, bytes, int]:
    """Headers, block and length of the record that ``record`` begins with; ValueError if it isn't good."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    if not mark or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("no version line")
    fields = dict(re.findall(r"^([\w-]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M))
    fields = {k.lower(): v for k, v in fields.items()}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no length")
    if "warc-type" not in fields or "warc-record-id" not in fields:
        raise ValueError("no type or id")
    size = int(fields["content-length"])
    if len(rest) < size + 4 or rest[size:size + 4] != b"\r\n\r\n" or whole and len(rest) != size + 4:
        raise ValueError("wrong length")
    block = rest[:size]
    if fields.get("warc-type") == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if fields.get("warc-payload-digest", "").removeprefix("sha1:") not in ("", digest(payload)):
            raise ValueError("wrong digest")
    return fields, block, len(head) + 4 + size + 4


def _read_one(window: _Window) -> tuple[dict, bytes, int]:
    """The record that begins at the window's place, and the place after it."""
    start = window.at
    while len(window.held) < len(MEMBER) + 7 and window.more():
        pass
    if window.held.startswith(MEMBER):
        unpacker, parts, fed = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if fed == len(window.held) and not window.more():
                raise ValueError("member cut off")
            piece = window.held[fed:]
            fed = len(window.held)
            try:
                parts.append(unpacker.decompress(piece))
            except zlib.error as error:
                raise ValueError(f"bad member: {error}") from None
        fields, block, _ = _parse(b"".join(parts), whole=True)
        return fields, block, start + fed - len(unpacker.unused_data)
    if not window.held.startswith(b"WARC/1."):
        raise ValueError("no member or version line")
    while b"\r\n\r\n" not in window.held and len(window.held) < READ_BYTES and window.more():
        pass
    need = re.search(rb"\r\nContent-Length:[ \t]*(\d+)", window.held.partition(b"\r\n\r\n")[0], re.I)
    if need:
        size = window.held.find(b"\r\n\r\n") + 8 + int(need[1])
        if start + size > window.size:
            raise ValueError("record cut off")
        while len(window.held) < size and window.more():
            pass
    fields, block, size = _parse(window.held, whole=False)
    return fields, block, start + size


def salvage(stream, size: int) -> Iterator[tuple]:
    """Every good record as ("record", place, fields, block), and every skipped stretch as ("gap", start, end, reason)."""
    window, at, bad = _Window(stream, size), 0, None
    while at < size:
        window.seek(at)
        try:
            fields, block, after = _read_one(window)
        except ValueError as error:
            bad = bad or (at, str(error))
            at = window.find_start(at + 1)
            continue
        if bad:
            yield "gap", bad[0], at, bad[1]
            bad = None
        yield "record", at, fields, block
        at = after
    if bad:
        yield "gap", bad[0], size, bad[1]


def _number(field: str | None) -> int | None:
    return int(field) if re.fullmatch(r"-?\d+", field or "") else None


def _read_part(gaps: bool):
    names = [x.split()[0] for x in (GAPS if gaps else RECORDS).split(", ")]
    kinds = [pa.string() if x.split()[1] == "string" else pa.int64() for x in (GAPS if gaps else RECORDS).split(", ")]

    def rows(path: str) -> Iterator[tuple]:
        with open_input(path) as stream:
            for kind, at, x, y in salvage(stream, stream.size()):
                if gaps and kind == "gap":
                    yield path, at, x, y
                elif not gaps and kind == "record":
                    yield (_number(x.get("x-page-id")), int(x.get("x-payload-length", len(y.partition(b"\r\n\r\n")[2]))),
                           x.get("warc-payload-digest", "").removeprefix("sha1:"), x.get("warc-type"),
                           _number(x.get("x-refers-to-page-id")), path, at)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held = []
                for row in rows(path):
                    held.append(row)
                    if len(held) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
    return read


def read_archives(files: DataFrame) -> DataFrame:
    """``files``: (path). One row per record that could be read, with its file and place."""
    return _spread(files).mapInArrow(_read_part(False), RECORDS)


def archive_gaps(files: DataFrame) -> DataFrame:
    """``files``: (path). The byte ranges that no record could be recovered from, with the first reason."""
    return _spread(files).mapInArrow(_read_part(True), GAPS)


def _spread(files: DataFrame) -> DataFrame:
    prepare(files.sparkSession)
    return files.select("path").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
