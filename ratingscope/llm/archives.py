"""Legacy ARC web archives converted to WARC, and WARC archives read back.

ARC files begin with a version block that names the fields of the header line of every
record. The converter follows that version, takes each record's declared length, and
writes the WARC fields that ARC lacks: identifiers, types, digests and ISO dates.
Payloads that repeat are stored once; later ones become revisits that refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
ADDRESS = re.compile(rb"^[a-z][a-z0-9+.-]*:", re.IGNORECASE | re.MULTILINE)
DATE, LENGTH = re.compile("[0-9]{8,14}"), re.compile("[0-9]{1,18}")
UNREADABLE = "unreadable"  # the type of what stands between the records of a damaged archive
RECORD_END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100
RECORD = ("record_id string, warc_type string, target_uri string, warc_date string, http_header binary, payload binary, "
          "payload_digest string, record_key long")
ARROW_RECORD = pa.schema([("record_id", pa.string()), ("warc_type", pa.string()), ("target_uri", pa.string()),
                          ("warc_date", pa.string()), ("http_header", pa.binary()), ("payload", pa.binary()),
                          ("payload_digest", pa.string()), ("record_key", pa.int64())])
READ_AT_ONCE = 256  # records in a batch


def arc_header(content: bytes, at: int, layouts: Iterable[tuple[str, ...]],
               dated: bool = True) -> tuple[dict[str, str], int, int] | None:
    """The fields of the header line at `at` by the first layout that fits, and where its block starts and should end."""
    end = content.find(b"\n", at)
    line = content[at:end].decode("utf-8", "replace").strip() if end >= 0 else ""
    for names in layouts:
        fields = dict(zip(names, values := line.rsplit(" ", len(names) - 1)))
        if (len(values) == len(names) and LENGTH.fullmatch(fields["length"])
                and (not dated or DATE.fullmatch(fields["date"]))):
            return fields, end + 1, end + 1 + int(fields["length"])
    return None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's position, header fields and block.

    Where a header can't be read or its length leads past the end, reading goes on at
    the next line that is surely a header. The part between comes as a block whose only
    field is the date of the header before it (1970 if there is none). A truncated last
    record is left out.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, layouts, date = 0, [ARC_FIELDS[b"2"], ARC_FIELDS[b"1"]], "19700101"
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        # After a record a header is due, so an odd date doesn't matter there.
        header = arc_header(content, at, layouts) or arc_header(content, at, layouts[:1], dated=False)
        if header is None or header[2] > len(content):
            later = (m.start() for m in ADDRESS.finditer(content, at + 1))
            after = next((p for p in later if (h := arc_header(content, p, layouts)) and h[2] <= len(content)), None)
            if after is not None or header is None:
                yield at, {"date": date}, content[at:after]
            at = len(content) if after is None else after
            continue
        fields, start, stop = header
        date, names = fields["date"], tuple(fields)
        if fields["url"].startswith("filedesc://"):  # the text of the version block says which fields follow
            names = ARC_FIELDS.get(content[start:start + 1], names)
        else:
            yield at, fields, content[start:stop]
        layouts.sort(key=lambda layout: layout != names)
        at = stop


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response with its closing blank line, and the payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def header_value(header: bytes, name: str) -> str | None:
    for line in header.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == READ_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def convert(archives: DataFrame, key_header: str = "X-Record-Key") -> DataFrame:
    """The records of ARC files as WARC records, one row each.

    `archives` has path and content, as Spark's binaryFile source gives them; null
    contents hold no records. A record's identifier follows from its path and
    position, so converting again gives the same. HTTP answers become responses,
    anything else resources. A part of a damaged file that can't be read as records
    becomes a row of the type `unreadable` without an address. `record_key` is the
    whole number in the HTTP header field `key_header`, if there is one.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*[batch.column(c) for c in ("path", "content")]):
                for at, fields, block in arc_records(content.as_py() or b""):
                    header, payload = split_http(block)
                    key, date = header_value(header, key_header), fields["date"].ljust(14, "0")
                    kind = UNREADABLE if "url" not in fields else "response" if header else "resource"
                    yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", kind, fields.get("url"),
                           f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                           header, payload, hashlib.sha256(payload).hexdigest(), int(key) if key and key.isdigit() else None)

    return archives.select("path", "content").mapInArrow(lambda batches: _batches(rows(batches), ARROW_RECORD), RECORD)


def mark_revisits(records: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """`records` with `refers_to`: for a payload that repeats, the record that keeps it; else null.

    Of equal payloads of `least_bytes` and more, the record with the smallest key
    keeps it, then that with the smallest identifier. Others become revisits
    without a payload. Unreadable parts stay as they are. Only digests are grouped,
    never payloads.
    """
    rank = F.struct(F.col("record_key").isNull().alias("no_key"), "record_key", "record_id")
    whole = records.where((F.length("payload") >= least_bytes) & (F.col("warc_type") != UNREADABLE))
    named = whole.select("payload_digest", "record_id", rank.alias("rank"))
    firsts = (named.groupBy("payload_digest").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("payload_digest", F.col("first.record_id").alias("refers_to")))
    repeats = named.join(firsts, "payload_digest").where("record_id != refers_to").select("record_id", "refers_to")
    again = F.col("refers_to").isNotNull()
    return records.join(repeats, "record_id", "left").withColumns({
        "warc_type": F.when(again, "revisit").otherwise(F.col("warc_type")),
        "payload": F.when(~again, F.col("payload"))})


def write_warc(records: DataFrame, path: str, records_per_file: int = 2000) -> None:
    """Writes the records as gzip-compressed WARC files of at most `records_per_file` records."""
    block = F.concat(F.col("http_header"), F.coalesce("payload", F.lit(b"")))

    def field(name: str, value) -> object:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    named = lambda column: F.concat(F.lit("<"), F.col(column), F.lit(">"))
    http = F.when(F.length("http_header") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("warc_type")), field("WARC-Record-ID", named("record_id")),
        field("WARC-Target-URI", F.col("target_uri")), field("WARC-Date", F.col("warc_date")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("WARC-Refers-To", named("refers_to")),
        field("WARC-Profile", F.when(F.col("refers_to").isNotNull(),
                                     "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Type", http), field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    (records.select(F.concat(head, block.cast("string")).alias("value")).write
     .option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def warc_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a WARC file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        header = content[at:end]
        stop = end + 4 + int(header_value(header, "Content-Length") or 0)
        yield header, content[end + 4:stop]
        at = stop + len(RECORD_END)


def read_warc(spark: SparkSession, path: str, key_header: str = "X-Record-Key") -> DataFrame:
    """The records of the WARC files in `path`, with the columns of `convert` and `refers_to`.

    The digest is computed from the payload, and taken from the header for a revisit.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column("content"):
                for head, block in warc_records(content.as_py()):
                    header, payload = split_http(block)
                    kind, key = header_value(head, "WARC-Type"), header_value(header, key_header)
                    own = (header_value(head, "WARC-Payload-Digest") or "").rpartition(":")[2]
                    refers = header_value(head, "WARC-Refers-To")
                    yield (header_value(head, "WARC-Record-ID").strip("<>"), kind, header_value(head, "WARC-Target-URI"),
                           header_value(head, "WARC-Date"), header, None if kind == "revisit" else payload,
                           own if kind == "revisit" else hashlib.sha256(payload).hexdigest(),
                           int(key) if key and key.isdigit() else None, refers and refers.strip("<>"))

    schema = ARROW_RECORD.append(pa.field("refers_to", pa.string()))
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(lambda batches: _batches(rows(batches), schema), RECORD + ", refers_to string")


def payload_index(records: DataFrame) -> DataFrame:
    """For each record key: payload_bytes, payload_digest, record_type, and the key of the record it refers to."""
    small = records.select("record_id", "record_key", "warc_type", "payload_digest", "refers_to",
                           F.length("payload").cast("long").alias("bytes"))
    kept = small.where("refers_to is null").select(
        F.col("record_id").alias("refers_to"), F.col("record_key").alias("first_key"), F.col("bytes").alias("first_bytes"))
    return small.join(kept, "refers_to", "left").select(
        "record_key", F.coalesce("bytes", "first_bytes").alias("payload_bytes"), "payload_digest",
        F.col("warc_type").alias("record_type"), F.col("first_key").alias("refers_to"))
