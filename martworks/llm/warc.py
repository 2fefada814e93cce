"""Legacy ARC web archives converted to WARC, and WARC archives read back.

An ARC file starts with a version block, which says what the fields of the header lines
are. Each header line ends with the length of the data that follows, so records are found
by length alone, whatever they contain. Conversion gives each record the identifier,
timestamp, type and digests that WARC asks for. A payload that another record holds too is
kept once: the other records refer to it as revisits.

Archives are read and written by Spark as text whose separator is the one between records,
so they may lie wherever Spark can read. Archives larger than
``spark.sql.files.maxPartitionBytes`` must be compressed with gzip, as archives usually
are; each is then read as a stream by one task, which holds one record at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.rows import stored

#: What the header lines of each version of the format hold.
FIELDS = {
    1: ("url", "ip", "archived", "content_type", "length"),
    2: ("url", "ip", "archived", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
VERSION_BLOCK = b"filedesc://"
#: Bytes of records that are handed on together.
BATCH = 4_000_000
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PARSED = ", ".join(f"{n} binary" for n in ("url", "ip", "archived", "content_type", "http_head", "payload"))


class Lines:
    """A file given as its lines, of which it can also read a number of bytes."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.left = lines, None

    def next(self) -> bytes | None:
        """The next line, or what the last record left of it; None at the end."""
        line, self.left = self.left, None
        return next(self.lines, None) if line is None else line

    def take(self, length: int) -> bytes:
        """The next ``length`` bytes, line ends included; fewer where the file ends."""
        parts, size = [], 0
        while size < length and (line := self.next()) is not None:
            parts.append(line)
            size += len(line) + 1
        data = b"\n".join([*parts, b""])
        self.left = data[length:-1] or None
        return data[:length]


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, up to its blank line, and its payload; other data has no head."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    at = end.end() if end else len(block) if block.startswith(b"HTTP/") else 0
    return block[:at], block[at:]


def arc_records(lines: Lines) -> Iterator[dict]:
    """The records of one ARC file, its version blocks among them."""
    fields = None
    while (line := lines.next()) is not None:
        if not line.strip():
            continue
        length = line.rpartition(b" ")[2].strip()
        if not length.isdigit() or not (fields or line.startswith(VERSION_BLOCK)):
            raise ValueError(f"not an ARC header line: {line[:200]}")
        block = lines.take(int(length))
        if line.startswith(VERSION_BLOCK):
            fields = FIELDS[int(block.split(None, 1)[0])]
        # URLs may hold spaces, so fields are counted from the end.
        record = dict(zip(fields, line.rsplit(b" ", len(fields) - 1)))
        head, payload = split_http(block)
        yield record | {"http_head": head, "payload": payload, "truncated": len(block) < int(length)}


def warc_records(lines: Lines) -> Iterator[dict]:
    """The records of one WARC file."""
    while (line := lines.next()) is not None:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]}")
        named = {}
        while line := (lines.next() or b"").strip():
            name, _, value = line.partition(b":")
            named[name.strip().lower()] = value.strip()
        block = lines.take(int(named[b"content-length"]))
        head, payload = split_http(block)
        yield {
            "record_type": named[b"warc-type"], "record_id": named[b"warc-record-id"], "refers_to": named.get(b"warc-refers-to"),
            "url": named.get(b"warc-target-uri"), "archived": named[b"warc-date"], "payload_digest": named.get(b"warc-payload-digest"),
            "http_head": head, "payload": None if named[b"warc-type"] == b"revisit" else payload,
        }


def _parsed(spark: SparkSession, paths: str | list[str], records: Callable, schema: str) -> DataFrame:
    """Rows of ``schema``, with the file (``archive``) and place (``position``) of each record."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns)))
        for (archive, start), own in groupby(lines, lambda line: line[:2]):
            if start:
                raise ValueError(f"{archive} is split: compress it or raise spark.sql.files.maxPartitionBytes")
            for position, record in enumerate(records(Lines(line for *_, line in own))):
                rows.append(record | {"archive": archive, "position": position})
                size += len(record["payload"] or b"")
                if size > BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)

    whole = f"archive string, position long, {schema}"
    types = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    arrow = pa.schema([(n, types[t]) for n, t in map(str.split, whole.split(","))])
    text = spark.read.option("lineSep", "\n").text(paths)
    text = text.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    found = text.mapInArrow(parse, whole)
    return found.select(*[F.col(f.name) if f.name in ("http_head", "payload", "position", "truncated") else F.col(f.name).cast("string") for f in found.schema])


def read_arc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of ARC files: archive, position, url, ip, archived, content_type, http_head, payload and truncated.

    Records of files that end too early hold what is left of them and are marked as
    truncated. Files of other formats and broken header lines raise an error.
    """
    return _parsed(spark, paths, arc_records, f"{PARSED}, truncated boolean")


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of WARC files; revisits have no payload but name their original in ``refers_to``."""
    text = ("record_type", "record_id", "refers_to", "url", "archived", "payload_digest", "http_head", "payload")
    return _parsed(spark, paths, warc_records, ", ".join(f"{n} binary" for n in text))


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in upper-case base 32, as WARC digests are written.

    The digest is read three times, so it should be a column and not an expression.
    """
    digits = [F.lpad(F.conv(F.substring(digest, at, size), 16, 32), size * 4 // 5, "0") for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_name(archive: Column, position: Column) -> Column:
    """A record identifier: a name-based UUID of the record's place in its archive."""
    digest = F.sha1(F.concat_ws("#", archive, position).cast("binary"))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("5"), F.substring(digest, 14, 3)),
             F.concat(variant, F.substring(digest, 18, 3)), F.substring(digest, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert(records: DataFrame, prefer: Column | None = None, min_bytes: int = 0) -> DataFrame:
    """WARC records (record_id, record_type, refers_to, record) of the ARC records that ``read_arc`` gives.

    Version blocks become ``warcinfo`` records, HTTP responses become ``response`` records
    and anything else becomes ``resource`` records. Of responses with equal payloads of at
    least ``min_bytes``, the one with the least ``prefer`` (by default the archive's
    timestamp; NULLs last) stays, and the others are ``revisit`` records without a payload.
    Remaining ties go to the lesser identifier.
    """
    info, http = F.col("url").startswith(VERSION_BLOCK.decode()), F.length("http_head") > 0
    prefer = F.col("archived") if prefer is None else prefer
    named = records.withColumn("record_id", record_name(F.col("archive"), F.col("position")))
    named = named.withColumn("same", F.when(http & (F.length("payload") >= min_bytes), F.sha2("payload", 256)))
    order = F.struct(prefer.isNull(), prefer, "record_id")
    firsts = named.where("same is not null").groupBy("same").agg(F.min(order)["record_id"].alias("original"), F.count("*").alias("n"))
    # Stored, so that a small table is known to be small and payloads needn't be shuffled.
    firsts = stored(firsts.where("n > 1").drop("n"), "archived-originals")
    found = named.join(firsts, "same", "left")
    again = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    kind = F.when(info, "warcinfo").when(again, "revisit").when(http, "response").otherwise("resource")
    found = found.withColumn("sha1", F.sha1("payload")).withColumn("record_type", kind).withColumn("refers_to", F.when(again, F.col("original")))

    about = F.concat(F.lit("format: WARC File Format 1.0\r\nconverted-from: "), F.col("url"), F.lit("\r\n")).cast("binary")
    block = F.when(info, about).when(again, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    date = F.regexp_replace(F.rpad("archived", 14, "0"), "^(.{4})(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    media = F.when(info, "application/warc-fields").when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))
    digest = F.concat(F.lit("sha1:"), base32(F.col("sha1")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), _field("WARC-Type", F.col("record_type")), _field("WARC-Record-ID", F.col("record_id")), _field("WARC-Date", date),
        _field("WARC-Target-URI", F.when(~info, F.col("url"))), _field("WARC-IP-Address", F.when(~info & (F.col("ip") != "0.0.0.0"), F.col("ip"))),
        _field("WARC-Warcinfo-ID", F.when(~info, record_name(F.col("archive"), F.lit(0)))), _field("WARC-Payload-Digest", F.when(~info, digest)),
        _field("WARC-Refers-To", F.col("refers_to")), _field("WARC-Profile", F.when(again, F.lit(REVISIT))),
        _field("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        _field("Content-Type", media), _field("Content-Length", F.length("block").cast("string")), F.lit("\r\n"),
    )
    return found.withColumn("block", block).select("record_id", "record_type", "refers_to", F.concat(head.cast("binary"), F.col("block")).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records that ``convert`` gives to gzip-compressed WARC files in the new folder ``path``."""
    records.select(F.col("record").cast("string")).write.text(path, compression="gzip", lineSep="\r\n\r\n")
