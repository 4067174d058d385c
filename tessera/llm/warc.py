"""Writing web pages to WARC archives, and a reader that salvages damaged ones.

Archives are written by Spark's text writer, one record per row with the blank
lines that end a record as separator, so a failed task leaves nothing behind. A
payload that occurs more than once is stored once; its other records are revisits
of that one.

The reader takes plain and gzipped archives. Every record is checked: its version
line, header, length, end and payload digest. After a failed check it searches
for the next version line or gzip member that passes, goes on from there, and
reports the bytes between as a gap. The content of a gzip member is searched in the
same way, as far as it can be decompressed.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import masked, masked_name, read_corpus, stored
from tessera.settings import DEFAULT_AS_OF, fresh_work_dir

RECORD_END = b"\r\n\r\n"
GZIP_START = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
PAGE_ID = "urn:page:"
# Payload bytes that the reader gathers before it passes records on.
BATCH_BYTES = 8_000_000


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """A record up to the blank lines at its end. A field that is NULL is left out."""
    lines = [
        F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
        for name, value in fields.items()
    ]
    length = F.octet_length(block).cast("string")
    return F.concat(
        F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit("Content-Length: "), length, F.lit("\r\n\r\n"), block,
    )


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    min_shared_bytes: int = 1000, pages_per_archive: int = 1_000, archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` to new archives in the folder ``path``.

    Of the pages with equal payloads of ``min_shared_bytes`` or more, the one
    with the largest id is a response and the others revisit it. All other pages
    are responses, and so is each of several rows that share the largest id.

    A reader holds one archive at a time, and can't hold 2 GiB. An archive has at most
    ``pages_per_archive`` pages, and only as many as fit in ``archive_bytes`` if all were
    as large as the largest. A page that is larger by itself has an archive of its own.

    A NULL html is an empty payload. A NULL url is left out of the header, and
    control characters and spaces in one are percent-encoded. It may be as long as a payload.
    """
    columns = {name: F.col(masked_name(pages, name)) for name in (page_id, url, html)}
    payload = F.coalesce(columns[html], F.lit(""))
    rows = masked(pages).select(
        columns[page_id].cast("bigint").alias("page"), columns[url].alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"),
    )
    # Percent-encoding makes three bytes of one; the other fields of both headers take less than 1,000.
    record_bytes = F.col("size") + 3 * F.coalesce(F.octet_length("url"), F.lit(0)) + 1000
    largest = rows.agg(F.max(record_bytes.cast("bigint"))).first()[0] or 1
    pages_per_archive = max(min(pages_per_archive, archive_bytes // largest), 1)
    shared = stored(
        rows.where(F.col("size") >= min_shared_bytes).groupBy("digest")
        .agg(F.max("page").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-payloads",
    ).select(F.col("digest").alias("shared"), "response")
    rows = rows.join(shared, F.col("digest") == F.col("shared"), "left")
    revisits = F.col("shared").isNotNull() & ~F.col("page").eqNullSafe(F.col("response"))

    encoded = F.col("url")
    for code in [*range(0x21), 0x7F]:
        encoded = F.replace(encoded, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    address = F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), encoded).otherwise(F.col("url"))
    named = lambda page: F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit("\r\n\r\n"),
    )
    common = {
        "WARC-Record-ID": named(F.col("page")),
        "WARC-Date": f"{DEFAULT_AS_OF:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "Content-Type": "application/http;msgtype=response",
    }
    response = _record({"WARC-Type": "response", **common}, F.concat(http, F.col("payload")))
    revisit = _record({
        "WARC-Type": "revisit", **common, "WARC-Refers-To": named(F.col("response")),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    }, http)
    (
        rows.select(F.when(revisits, revisit).otherwise(response).alias("value")).write
        .option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", pages_per_archive).text(path)
    )


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int
    payload_digest: str


class Damaged(ValueError):
    """A record or gzip member that fails a check."""


def _sha1_of(label: str) -> str:
    """The hexadecimal digest in a field such as ``sha1:...``, which may hold it in base32."""
    name, _, value = label.partition(":")
    if name.lower() != "sha1":
        return ""
    try:
        return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()
    except binascii.Error as error:
        raise Damaged("payload digest") from error


def header_fields(head: bytes) -> dict[str, str]:
    """The fields below the first line of a header, by name in lower case.

    A line that begins with white space continues the field before it. The values of a
    repeated field are joined by commas. Raises ``Damaged`` if a line holds no field.
    """
    fields: dict[str, str] = {}
    for line in re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("header")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def read_record(data: bytes, at: int) -> tuple[Record, int]:
    """The record that starts at ``at`` and where it ends; raises ``Damaged`` if a check fails."""
    if not VERSION_LINE.match(data, at):
        raise Damaged("version line")
    head_end = data.find(RECORD_END, at)
    fields = header_fields(data[at:head_end]) if head_end > 0 else {}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("header")
    start = head_end + len(RECORD_END)
    end = start + int(length)
    if data[end : end + len(RECORD_END)] != RECORD_END:
        raise Damaged("length")
    payload = data[start:end]
    size, revisit = None, fields.get("warc-type") == "revisit"
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(RECORD_END)
        size = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})", http)
    digest = _sha1_of(fields.get("warc-payload-digest", ""))
    if revisit:
        return Record(fields, b"", int(size[1]) if size else 0, digest), end + len(RECORD_END)
    actual = hashlib.sha1(payload).hexdigest()
    if digest and digest != actual:
        raise Damaged("payload digest")
    return Record(fields, payload, len(payload), actual), end + len(RECORD_END)


def decompress_member(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """The content of the gzip member that starts at ``at``, where reading it ended, and whether it is undamaged.

    The content of a damaged member is what stands before the damage.
    """
    member, parts, end, step = zlib.decompressobj(wbits=31), [], at, 65_536
    while not member.eof and end < len(data):
        before = member.copy() if step > 1 else member
        try:
            parts.append(member.decompress(data[end : end + step]))
        except zlib.error:
            if step == 1:
                break
            # An error discards the output of its whole step, so this one is repeated byte by byte.
            member, step = before, 1
            continue
        end = min(end + step, len(data))
    return b"".join(parts), end - len(member.unused_data), member.eof


def read_member(data: bytes, at: int) -> tuple[list[Record | str], int, bool]:
    """What the gzip member that starts at ``at`` holds, where reading it ended, and whether it is undamaged.

    That is its records and, if it is undamaged, the reason of each gap between them.
    Raises ``Damaged`` if there are gaps only.
    """
    content, end, whole = decompress_member(data, at)
    found = [entry for _, _, entry in salvage(content, VERSION_LINE)]
    records = [entry for entry in found if isinstance(entry, Record)]
    if not records and not whole:
        raise Damaged("gzip member")
    if not records and found:
        raise Damaged(found[0])
    return found if whole else records, end, whole


def salvage(data: bytes, starts: re.Pattern[bytes] = RECORD_START) -> Iterator[tuple[int, int, Record | str]]:
    """All that an archive holds, in order: (start, end, record), or (start, end, reason) for a gap.

    Gaps in a gzip member have the positions of the member, as its records do. The gap of a
    damaged member goes from its start to the next sound record. ``starts`` is VERSION_LINE
    for data without gzip members.
    """
    at, gap, reason = 0, 0, ""
    # Payload digests of the last damaged member. Its records may also stand in its bytes as they are, if they didn't compress.
    known, known_end = set(), 0
    while at < len(data):
        whole = True
        try:
            if starts is RECORD_START and data.startswith(GZIP_START, at):
                found, end, whole = read_member(data, at)
            else:
                record, end = read_record(data, at)
                found = [record]
                if at < known_end and record.payload_digest in known:
                    at = end
                    continue
        except Damaged as error:
            reason = reason or str(error)
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if reason:
            yield gap, at, reason
        for entry in found:
            yield at, end, entry
        if whole:
            at, gap, reason = end, end, ""
        else:
            known, known_end = {record.payload_digest for record in found}, end
            gap, reason = at, "gzip member"
            # The next member may start before the place where the damage showed.
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
    if reason:
        yield gap, len(data), reason


ENTRIES = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("gap", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("payload", T.BinaryType()),
])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in the folder ``path``, and one per gap.

    ``start`` and ``end`` are byte positions in the archive; records and gaps of one gzip
    member have those of the member. In a gap's row ``gap`` is the first check that failed, and
    the fields of a record are NULL. ``payload_bytes`` and ``payload_digest`` (SHA-1)
    are those of the full payload also for revisits, which have no payload here.
    Without ``payloads`` the column ``payload`` is NULL. A task holds one archive.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                for start, end, found in salvage(content.as_py()):
                    if isinstance(found, str):
                        rows.append((archive.as_py(), start, end, found, *[None] * 7))
                    else:
                        get, payload = found.fields.get, found.payload if payloads else None
                        rows.append((
                            archive.as_py(), start, end, None, get("warc-type"), get("warc-record-id"),
                            get("warc-refers-to"), get("warc-target-uri"), found.payload_bytes, found.payload_digest, payload,
                        ))
                        held += len(payload or b"") + 1000
                    if held > BATCH_BYTES:
                        yield _entries_batch(rows)
                        rows, held = [], 0
        yield _entries_batch(rows)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(entries, ENTRIES)


def _entries_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.BinaryType(): pa.binary()}
    columns = zip(*rows) if rows else [()] * len(ENTRIES)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[field.dataType]) for column, field in zip(columns, ENTRIES)], names=ENTRIES.names
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read these back, and return what they hold of each page."""
    path = fresh_work_dir(spark, "archives")
    write_archives(read_corpus(spark, root, "pages"), path)
    page = lambda name: F.regexp_extract(name, PAGE_ID + "(-?[0-9]+)", 1).try_cast("bigint")
    return read_archives(spark, path, payloads=False).where("gap IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
