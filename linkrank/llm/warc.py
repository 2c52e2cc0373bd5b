"""WARC archives without repeated payloads: write pages, store each payload once, read back.

Records carry the page's payload digest.  Of the pages with equal payloads of at
least ``MIN_REVISIT_BYTES`` bytes, the one with the smallest id is stored in full
(``response``); the others become ``revisit`` records that name it.  Which page is
which is settled on narrow rows of id and digest, before any payload moves.

A record of an HTML page is UTF-8 text from its first header to its last byte, and
records are separated by two line ends, so Spark's text writer writes the archives
in parallel and on any file system, compressed, one record a row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_path
from linkrank.sources.tables import read_table

MIN_REVISIT_BYTES = 100
# A payload with at least this share of all pages is joined by broadcast; there are at
# most as many of them as the share goes into 1.
HOT_SHARE = 0.001
RECORDS_PER_FILE = 50_000
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload an earlier page already has.

    ``headers`` holds ``page_id``, ``digest`` and ``payload_bytes`` of every page.
    """
    large = headers.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    originals = (
        large.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    hot = F.col("copies") >= max(2, HOT_SHARE * headers.count())
    parts = [
        large.join(F.broadcast(originals.where(hot)), "digest"),
        large.join(originals.where(~hot), "digest"),
    ]
    return parts[0].unionByName(parts[1]).where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) to gzip files under ``path``.

    Null pages have an empty payload; a null url leaves its header out, and blanks
    and control characters in a url are escaped.  Rows that repeat a page id with the same
    payload are records of the same type.  ``date`` is the time given in the records.
    """
    spark = pages.sparkSession
    rows = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumns({"digest": F.unhex(F.sha2("payload", 256)), "payload_bytes": F.octet_length("payload")})
    headers = scratch_path(spark, "page-digests")
    rows.select("page_id", "digest", "payload_bytes").write.parquet(headers)
    revisits = resolve_revisits(spark.read.parquet(headers))
    joined = rows.join(revisits, ["page_id", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("payload_bytes"),
        F.lit(END + END),
    )

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))

    def urn(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.lower(F.hex("digest")))),
        header("WARC-Refers-To", urn("refers_to")),
        header("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        header("Content-Length", block_bytes.cast("string")),
        F.lit(END),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    writer = joined.select(record.alias("value")).write.option("lineSep", END + END)
    writer.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive, by the stated lengths."""
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head_end].decode("utf-8").split(END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = head_end + 4
        end = begin + int(headers["Content-Length"])
        yield headers, archive[begin:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per record under ``path``: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A stored payload is hashed again and must match its header; a revisit states the
    length and digest of the payload it refers to.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )

    def number(urn: str | None) -> int | None:
        return int(urn.rstrip(">").rpartition(":")[2]) if urn else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(zlib.decompress(content.as_py(), 31)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if headers["WARC-Type"] == "response" and sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in record {headers.get('WARC-Record-ID')}")
                    rows.append(
                        {
                            "page_id": number(headers.get("WARC-Record-ID")),
                            "payload_bytes": int(http.rpartition(b": ")[2]),
                            "payload_digest": digest,
                            "record_type": headers["WARC-Type"],
                            "refers_to": number(headers.get("WARC-Refers-To")),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        parse, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to fresh archives and returns what reading them back finds."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
