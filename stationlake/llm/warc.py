"""Writing web pages as WARC archives and reading archives back as captures.

Every page becomes a transaction of three records: the response (or a revisit that points to an
earlier response with the same payload), its request, and metadata. The last two name the first
as concurrent. Reading parses the archives record by record and joins the records of each
transaction through those identifiers into one nested row, whichever record names the other.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written
from stationlake.session import run_scoped_path

LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 30_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
                 "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def record_id(kind: str, row: str) -> Column:
    """A repeatable ``urn:uuid`` for the record of one kind about one row."""
    digest = F.md5(F.concat(F.lit(kind + ":"), F.col(row).cast("string")).cast("binary"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def record(kind: Column, own_id: Column, block: Column, content_type: str, *headers: tuple[str, Column]) -> Column:
    """A WARC record without its closing blank lines; headers whose value is null are left out."""
    named = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Date", F.col("_date")), *headers,
             ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one transaction per page as gzipped WARC files under ``path``.

    A null page is an empty payload. Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes the one with the smallest key is the response, the others are
    revisits of it. Rows that share a key are archived each for itself, and a row without a key is
    a response only if no equal page has one. Line breaks in an address are percent-encoded.
    ``pages`` is read twice and should be a stored table, so that its rows keep their numbers.
    """
    address = F.replace(F.replace(F.coalesce(F.col(url), F.lit("about:blank")), F.lit("\r"), F.lit("%0D")),
                        F.lit("\n"), F.lit("%0A"))
    payload = F.coalesce(F.col(html), F.lit(""))
    pages = pages.select(F.col(key).alias("key"), address.alias("url"), payload.alias("html"),
                         F.monotonically_increasing_id().alias("row")).withColumns({
        "digest": F.sha2(F.col("html").cast("binary"), 256), "bytes": F.octet_length("html")})
    repeated = (pages.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min(F.struct(F.isnull("key"), "key", "row"))["row"].alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    pages = pages.join(repeated, "digest", "left").withColumn(
        "_date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("row"))
    own = record_id("response", "row")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    target = ("WARC-Target-URI", F.col("url"))
    response = record(
        F.when(revisit, "revisit").otherwise("response"), own,
        F.concat(head, F.when(revisit, "").otherwise(F.col("html"))), "application/http; msgtype=response", target,
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, record_id("response", "first"))),
        ("WARC-Profile", F.when(revisit, F.lit(PROFILE))))
    request = record(F.lit("request"), record_id("request", "row"), F.lit("GET / HTTP/1.1\r\n\r\n"),
                     "application/http; msgtype=request", target, ("WARC-Concurrent-To", own))
    metadata = record(F.lit("metadata"), record_id("metadata", "row"),
                      F.coalesce(F.concat(F.lit("page: "), F.col("key").cast("string"), F.lit("\r\n")), F.lit("")),
                      "application/warc-fields", target, ("WARC-Concurrent-To", own))
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """``Name: value`` lines up to the first blank one, names in lower case, values of a repeated name joined by commas."""
    fields: dict[str, str] = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_archive(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """The records of one archive file, gzipped or not, in the order of ``RECORD_SCHEMA``.

    A response's digest and size come from its payload, a revisit's from its headers.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            continue
        head = header_fields(stream)
        block = io.BytesIO(stream.read(int(head.get("content-length", 0))))
        kind, payload, fields = head.get("warc-type"), None, {}
        digest, size = head.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        if head.get("content-type", "").startswith("application/http"):
            block.readline()
            fields = header_fields(block)
            payload = block.read()
            size = len(payload)
            if kind == "revisit":
                size = int(fields.get("content-length", 0))
            elif kind == "response":
                digest = hashlib.sha256(payload).hexdigest()
        elif head.get("content-type", "").startswith("application/warc-fields"):
            fields = header_fields(block)
        else:
            payload = block.read()
        yield (head.get("warc-record-id"), kind, head.get("warc-target-uri"), head.get("warc-concurrent-to"),
               head.get("warc-refers-to"), digest, size, fields, payload if with_payload else None)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``; each file is parsed by one task."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for found in parse_archive(content, with_payload):
                    rows.append(found)
                    if len(rows) >= 2_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per transaction: capture_id, response (or revisit), requests and metadata.

    A request or metadata belongs to a response that it names, that names it, or that is linked so
    with the record it names. Records that name a response the archives lack form a row whose
    response is null.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    main = F.col("type").isin("response", "revisit", "resource")
    named = F.split("concurrent_to", ", ")
    capture = F.when(main, F.col("record_id")).otherwise(F.coalesce(named[0], "record_id"))
    groups = written(records.groupBy(capture.alias("capture_id")).agg(
        F.first(F.when(main, whole), ignorenulls=True).alias("response"),
        F.collect_list(F.when(F.col("type") == "request", whole)).alias("requests"),
        F.collect_list(F.when(F.col("type") == "metadata", whole)).alias("metadata"),
        F.flatten(F.collect_list(F.concat(F.array("record_id"), F.coalesce(named, F.array())))).alias("linked")), "transactions")
    # Groups without a response join the one that their records are linked with; most archives have none.
    complete, loose = groups.where("response IS NOT NULL"), groups.where("response IS NULL")
    owners = complete.select(F.explode("linked").alias("capture_id"), F.col("capture_id").alias("owner")).where(
        "capture_id <> owner").groupBy("capture_id").agg(F.min("owner").alias("owner"))
    loose = loose.join(owners, "capture_id", "left")
    added = loose.where("owner IS NOT NULL").groupBy("owner").agg(*[
        F.flatten(F.collect_list(kind)).alias(f"more_{kind}") for kind in ("requests", "metadata")])
    joined = complete.join(added, F.col("capture_id") == F.col("owner"), "left").select("capture_id", "response", *[
        F.concat(kind, F.coalesce(f"more_{kind}", F.array())).alias(kind) for kind in ("requests", "metadata")])
    return joined.union(loose.where("owner IS NULL").select(joined.columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's record.

    A revisit names the page whose response it refers to.
    """
    path = run_scoped_path(spark, "llm", "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    captures = written(assemble_captures(read_records(spark, path, with_payload=False)).select(
        "capture_id", "response", F.col("metadata")[0]["fields"]["page"].cast("long").alias("page_id")), "captures")
    referred = captures.where("response.type = 'response'").select(
        F.col("capture_id").alias("referred"), F.col("page_id").alias("refers_to"))
    return captures.join(referred, F.col("response.refers_to") == F.col("referred"), "left").select(
        "page_id", "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), "refers_to")
