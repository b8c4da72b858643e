"""Write web pages as WARC archives, deduplicating identical payloads with revisit records."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.joins import salted_lookup
from foldwise.llm.warc_records import BLANK_LINE, GZIP_FORMAT, Storage
from foldwise.runtime import reliable_checkpoint
from foldwise.sources import files

MIN_REVISIT_BYTES = 1000
GZIP_LEVEL = 1
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: Column) -> Column:
    """The ``WARC-Record-ID`` of a page."""
    return F.concat(
        F.lit("<urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("unknown")),
        F.lit(">"),
    )


def parse_page_id(warc_record_id: Column) -> Column:
    """Extract the page ID from a ``record_id`` value, or return null if it has none."""
    return F.regexp_extract(warc_record_id, "^<urn:page:(.*)>$", 1).try_cast("long")


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``digest`` for duplicate payloads, with the page that stores each one as ``refers_to``."""
    eligible_df = reliable_checkpoint(
        payloads_df.where(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    canonical_df = eligible_df.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("lowest")
    )
    duplicate_digests_df = canonical_df.where("lowest < refers_to").drop("lowest")
    return (
        salted_lookup(eligible_df, duplicate_digests_df, "digest", "page_id", "inner")
        .where("page_id != refers_to")
        .distinct()
    )


def _serialise_record(captured_at: datetime) -> Column:
    page_id = F.col("page_id")
    refers_to = F.col("refers_to")
    payload_size = F.length("payload")
    is_revisit = refers_to.isNotNull()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_header = F.format_string(HTTP_HEADER, payload_size)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, record_id(refers_to)),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Payload-Length": payload_size,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(
        warc_header.cast("binary"),
        F.lit(BLANK_LINE),
        http_header.cast("binary"),
        body,
        F.lit(BLANK_LINE),
    )


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new ``output_dir``, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` becomes a response
    record and the others become revisit records that refer to it. Both types include the payload's SHA-1 and, in
    ``WARC-Payload-Length``, its size. A null ``html`` is written as empty and a null ``url`` as ``about:blank``.
    A page without an ID is always a response, and duplicate rows each get a record.

    Each task writes to a hidden temporary file and renames it on completion, so failed or rerun tasks leave no
    partial or duplicate archives. The ``_archives`` manifest table lists the archives once all are written.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists already; archives go to a new folder"
        )
    output_dir, storage = files.qualify_path(spark, output_dir), Storage.of(spark)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if (first_record := next(records, None)) is None:
            return
        filesystem, base_path = storage.locate(output_dir)
        filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' * compress}"
        temp_path = f"{base_path}/.{filename}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            sizes = (
                stream.write(
                    zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT)
                    if compress
                    else record
                )
                for record in chain([first_record], records)
            )
            n_bytes = sum(sizes)
        filesystem.move(temp_path, f"{base_path}/{filename}")
        yield pa.record_batch({"name": [filename], "n_bytes": [n_bytes]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    with_revisits_df = payloads_df.join(
        _find_revisits(payloads_df, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    records_df = with_revisits_df.select(
        _serialise_record(captured_at or datetime.now(UTC)).alias("record")
    )
    records_df.mapInArrow(write_archive, "name string, n_bytes long").write.parquet(
        f"{output_dir}/_archives"
    )
