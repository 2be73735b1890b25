"""Converts legacy ARC web archives to WARC, and reads WARC archives.

An ARC archive starts with a block that states its version and the fields of its header
lines; each record is such a line and as many bytes as it declares. The converter derives
what WARC asks for beyond that: identifiers, ISO times, record types and payload digests.
A payload that was captured before becomes a revisit of its first capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.joins import bounded_broadcast
from bizspark.llm.common import saved
from bizspark.session import output_root

# Records of a new archive, so that any of them fits one task when it is read.
ARCHIVE_RECORDS = 5_000
# Payloads with copies whose first captures are sent to all tasks; about 200 bytes each.
MOST_COPIED = 200_000

# Fields of header lines by ARC version, for archives whose first block doesn't list them.
ARC_FIELDS = {
    b"1": "URL IP-address Archive-date Content-type Archive-length",
    b"2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_ARC_COLUMNS = ["uri", "ip", "captured", "content_type", "head", "payload", "payload_digest", "place"]
_ARC_SCHEMA = "uri string, ip string, captured string, content_type string, head binary, payload binary, payload_digest string, " \
              "place string"
_WARC_COLUMNS = ["record_id", "record_type", "uri", "captured", "payload_bytes", "payload_digest", "refers_to", "refers_to_uri"]
_WARC_SCHEMA = "record_id string, record_type string, uri string, captured string, payload_bytes long, " \
               "payload_digest string, refers_to string, refers_to_uri string"


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC writes it."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a block, with its blank line, and the payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def arc_records(content: bytes) -> Iterator[tuple]:
    """Records of one ARC archive, plain or gzipped, in the order of ``_ARC_COLUMNS``, without their place."""
    file, fields = _opened(content), None
    while line := file.readline():
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1 if fields else 4)
        length = int(parts[-1])
        block = file.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        if fields is None:
            version, _, names = block.partition(b"\n")
            names = names.partition(b"\n")[0].decode() or ARC_FIELDS[version[:1]]
            fields = names.lower().split()
            continue
        row = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts)))
        head, payload = _split_http(block)
        yield row["url"], row["ip-address"], row["archive-date"], row["content-type"], head, payload, digest(payload)


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC archives given as (path, content), the columns of Spark's ``binaryFile``.

    Archives without records give no rows; one that ends inside a record is an error.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                records = enumerate(arc_records(content or b""))
                yield from _frames(((*record, f"{path}:{k}") for k, record in records), _ARC_COLUMNS)
    return archives.select("path", "content").mapInPandas(parse, _ARC_SCHEMA)


def _frames(rows: Iterator[tuple], columns: list[str], most: int = 500) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded length."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def write_warc(records: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes the records of ``read_arc`` as gzipped WARC archives of up to ``ARCHIVE_RECORDS`` records.

    Of the captures of a payload of ``least_bytes`` or more, the earliest (then that of the
    smallest address) is kept whole and the others revisit it. Identifiers are derived from
    address, time, payload and place in the old archives, so writing again gives the same records, and
    a record that was archived twice stays two. A time with missing
    digits gets the earliest it can mean.
    """
    name = F.sha1(F.concat_ws(" ", "uri", "captured", "payload_digest", "place"))
    dashed = F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5")
    full = F.concat("captured", F.substr(F.lit("00000101000000"), F.length("captured") + 1))
    date = F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    rows = records.select("*", F.concat(F.lit("<urn:uuid:"), dashed, F.lit(">")).alias("id"), date.alias("date"))
    own = F.struct("date", "uri", "id")
    firsts = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
              .agg(F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Broadcast if they are few, so that payloads aren't shuffled to find their copies.
    rows = rows.join(bounded_broadcast(saved(firsts), MOST_COPIED), "payload_digest", "left")
    again = F.coalesce((F.octet_length("payload") >= least_bytes) & (F.col("first.id") != F.col("id")), F.lit(False))
    http = F.octet_length("head") > 0
    kind = F.when(again, "revisit").when(http, "response").otherwise("resource")
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    line = lambda field, value, when=None: (
        F.concat(F.lit(f"{field}: "), value, F.lit("\r\n")) if when is None
        else F.when(when, F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))).otherwise(""))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.col("id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip"), F.col("ip") != "0.0.0.0"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), again),
        line("WARC-Refers-To", F.col("first.id"), again), line("WARC-Refers-To-Target-URI", F.col("first.uri"), again),
        line("WARC-Refers-To-Date", F.col("first.date"), again),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (rows.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", ARCHIVE_RECORDS).option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def warc_records(content: bytes) -> Iterator[tuple]:
    """Records of one WARC archive, plain or gzipped, in the order of ``_WARC_COLUMNS``.

    The digest of a payload that is there is computed anew. A revisit has its digest and
    length from the headers it was captured with.
    """
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        head, payload = _split_http(file.read(int(fields["content-length"])))
        kind = fields["warc-type"]
        if kind == "revisit":
            told = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size, sha = int(told[1]) if told else None, fields.get("warc-payload-digest", "").removeprefix("sha1:")
        else:
            size, sha = len(payload), digest(payload)
        yield (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-date"), size, sha,
               fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC archives in a folder, without payloads."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _frames(warc_records(content), _WARC_COLUMNS, 10_000)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, _WARC_SCHEMA)


def convert(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Converts ARC archives to WARC in a new folder of the shared storage and lists its records.

    An empty archive or a null one adds no record, and an archive that is there twice adds all its records twice.
    """
    folder = os.path.join(output_root(spark), "warc", uuid.uuid4().hex)
    write_warc(read_arc(archives), folder)
    return read_warc(spark, folder)
