"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC archive begins with a version block that says which fields its record
headers have: version 1 ends with type and length, version 2 puts a result
code, checksum, location, offset and file name between them. The declared
length tells where a record ends. Each record becomes a WARC record with an
identifier made from its archive and place, an ISO date, the WARC type and a
payload digest. A payload of MIN_SHARED bytes or more that occurs several
times is stored once; the other records are revisits that refer to it.

Spark's text writer makes the files: a WARC record ends with two line ends,
which serve as its line separator.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_BLOCK = re.compile(rb"filedesc://\S* \S+ \d* \S+(?: \S+)*? (\d+)\n")
# Fields after the URL, by version.
FIELDS = {b"1": ("ip", "date", "mime", "length"), b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length")}
MIN_SHARED = 1000
RECORD_END = "\r\n\r\n"
FILE_BYTES = 32 << 20
RECORDS = "archive string, sequence long, at long, url string, ip string, date string, mime string, head binary, payload binary"
READ = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string"


def parse_arc(data: bytes) -> Iterator[dict]:
    """The records of an ARC archive, without its version block.

    A web response has its protocol header in head. A header line that can't
    be read is an error, as nothing after it could be placed.
    """
    first = VERSION_BLOCK.match(data)
    if not first:
        raise ValueError("no version block at the start of the archive")
    fields = FIELDS[data[first.end() : first.end() + 1]]
    at = first.end() + int(first[1])
    while True:
        while data[at : at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(data):
            return
        end = data.index(b"\n", at)
        # The URL may hold spaces, the other fields don't.
        url, *rest = data[at:end].rstrip(b"\r").rsplit(b" ", len(fields))
        if len(rest) != len(fields):
            raise ValueError(f"header line with too few fields at byte {at}")
        values = {name: value.decode("utf-8", "replace") for name, value in zip(fields, rest)}
        block = data[end + 1 : end + 1 + int(values["length"])]
        cut = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
        if cut == 3:  # a protocol header without an end
            cut = len(block)
        yield {"at": at, "url": url.decode("utf-8", "replace"), "head": block[:cut], "payload": block[cut:]} | {k: values[k] for k in ("ip", "date", "mime")}
        at = end + 1 + int(values["length"])


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of the archives: (archive string, sequence long, content binary). Null contents have none."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n in ("head", "payload") else pa.int64() if n in ("sequence", "at") else pa.string()) for n in names])
        for batch in batches:
            rows, held = [], 0
            for archive, sequence, content in zip(*(batch.column(k) for k in range(3))):
                for record in parse_arc(content.as_py()) if content.is_valid else ():
                    rows.append(record | {"archive": archive.as_py(), "sequence": sequence.as_py()})
                    held += len(record["payload"])
                    if held > FILE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("archive", "sequence", "content").mapInArrow(records, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC files of ARC records to a new folder.

    Of records that share a payload, the one with the highest sequence keeps
    it (then the last archive and place); rows that repeat that one keep it too.
    """
    record_id = F.format_string("arc:%s#%d", F.coalesce("archive", F.lit("")), "at")
    found = records.withColumns({"id": record_id, "digest": F.sha1("payload"), "n": F.octet_length("payload").cast("long")})
    size = found.agg(F.sum("n"), F.count(F.lit(1))).first()
    per_file = max(1, int(FILE_BYTES * size[1] / max(size[0] or 0, 1)))
    shared = (
        found.where(F.col("n") >= MIN_SHARED).groupBy("digest")
        .agg(F.max(F.struct("sequence", "archive", "at", "id"))["id"].alias("keeper"), F.count(F.lit(1)).alias("times"))
        .where("times > 1").select("digest", "keeper")
    )
    rows = found.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("keeper") != F.col("id"), F.lit(False)))
    web = F.octet_length("head") > 0
    when = F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(F.col("revisit"), F.col("head")).otherwise(F.concat("head", "payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").when(web, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: <"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.coalesce(when, F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(F.col("ip") != "0.0.0.0", F.concat(F.lit("WARC-IP-Address: "), "ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("Payload-Length: "), "n"),
        F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <"), "keeper", F.lit(">"))),
        F.concat(F.lit("Content-Type: "), F.when(web, "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines, F.lit("\r\n")).cast("binary"), block)
    writer = rows.select(record.cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", per_file).text(path)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of a WARC archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, data[start:at]
        at += len(RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a folder's WARC files; a stored payload is measured, a revisit's is as declared."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                out = []
                for fields, block in parse_warc(zlib.decompress(content.as_py(), wbits=31)):
                    kind = fields["WARC-Type"]
                    payload = block[block.find(b"\r\n\r\n") + 4 :] if kind == "response" else block
                    size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind != "revisit":
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    refers = fields.get("WARC-Refers-To")
                    out.append((fields["WARC-Record-ID"][1:-1], kind, refers and refers[1:-1], fields["WARC-Target-URI"], size, digest))
                columns = list(zip(*out)) or [[]] * 6
                names = [field.split()[0] for field in READ.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "payload_bytes" else pa.string()) for n, c in zip(names, columns)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, READ)
