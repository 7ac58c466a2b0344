"""Web archives in which a repeated payload is stored once.

Only payload digests are shuffled to find repeats.  The first page of each payload is
written as a response record; the others become revisit records that refer to it, with
headers of their own and no payload.  Spark's text writer makes the files: a record is
one value and two line ends separate records, so each file is a WARC/1.1 archive,
compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.staging import read_corpus, staged, staged_path

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Records in one file, so that no file grows with the input.
RECORDS = 20_000

SCHEMA = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload string"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: eight digits for each ten of the hexadecimal form."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolved(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload``, ``bytes``, ``digest`` and ``first`` to ``page_id, url, html``.

    ``first`` is the smallest page id with an equal payload if that is another page's, and
    null for responses.  Payloads below ``least_bytes`` are never revisits.  A page without
    an id is a response.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("digest")
    )
    seen = pages.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    repeated = staged(seen.where("first < last").select("digest", "first"), "repeated")
    return pages.join(repeated, "digest", "left").withColumn("first", F.when(F.col("first") < F.col("page_id"), F.col("first")))


def records(pages: DataFrame) -> DataFrame:
    """One text ``value`` for each resolved page: headers, an empty line and the block."""
    name = lambda page: F.concat(F.lit("<urn:page:"), F.url_encode(page.cast("string")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes"), F.lit(END + END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    size = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    # A line end in an address would end its header.
    address = F.regexp_replace("url", r"[\r\n]+", "%0A")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), size),
    ]
    return pages.select(F.concat(F.concat_ws(END, *fields), F.lit(END + END), block).alias("value"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` to gzip-compressed WARC files in the new folder ``path``.

    A null html is an empty payload, and a null url leaves out its header.  Other columns
    are not read.  An empty table gives an archive without records.
    """
    (
        records(resolved(pages, least_bytes))
        .write.option("lineSep", END + END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS)
        .text(path)
    )


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := file.readline().decode().rstrip(END)):
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(name: str | None) -> str | None:
    return unquote_plus(name.removeprefix("<urn:page:").removesuffix(">")) if name else None


def parsed(archive: bytes, payloads: bool = True) -> Iterator[tuple]:
    """The records of one archive, compressed or not, as rows of SCHEMA, one at a time.

    A response's size and digest are taken from the payload itself.
    """
    plain = io.BytesIO(archive)
    file = io.BufferedReader(gzip.GzipFile(fileobj=plain)) if archive[:2] == b"\x1f\x8b" else plain
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _headers(file)
        block = io.BytesIO(file.read(int(fields["content-length"])))
        block.readline()
        http = _headers(block)
        size, digest, payload = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), None
        if fields["warc-type"] == "response":
            body = block.read()
            size, digest = len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()
            payload = body.decode() if payloads else None
        refers_to = _page(fields.get("warc-refers-to"))
        yield (_page(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields["warc-type"], size, digest, refers_to, payload)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, as SCHEMA.

    ``payloads=False`` leaves payloads out once their size and digest are known.
    """
    columns = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for row in parsed(archive, payloads):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(run, SCHEMA)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back: how each page was stored."""
    pages = read_corpus(spark, folder, "pages")
    path = staged_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast(kind),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind),
    )
