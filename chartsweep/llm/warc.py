"""Write and read web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from chartsweep.llm.stored_rows import ParquetRowScan
from chartsweep.llm.tasks import ship_library
from chartsweep.llm.warc_files import BLANK_LINE, write_file
from chartsweep.llm.warc_reader import RANGE_BYTES, read_records
from chartsweep.operators.joins import (
    keep_matching,
    distinct_keys,
    join_lookup,
    union_all,
)
from chartsweep.sources import files
from chartsweep.sources.scratch import pin, scratch_scope

MIN_REVISIT_BYTES = 100

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the bytes written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. The input is scanned twice to avoid
    shuffling payloads. Each task writes one file to the new ``folder``, and a ``_SUCCESS`` marker
    is written once all files are complete.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and line breaks in a
    url are percent-encoded. Null ids sort last. Duplicate rows produce duplicate records, extra
    columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    files.validate_output_path(spark, folder, files.input_locations([pages]))
    files.make_folder(spark, folder)
    record_col = _record((captured_at or datetime.now(UTC)).astimezone(UTC)).alias(
        "record"
    )
    write_fn = partial(
        _write_partition, quote(files.qualify_path(spark, folder), safe=":/@"), compress
    )
    with scratch_scope(spark):
        records = _deduplicate_payloads(
            ParquetRowScan.of(pages), min_revisit_bytes
        ).select(record_col)
        bytes_written = (
            records.mapInArrow(write_fn, "size long").agg(F.sum("size")).first()[0]
        )
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return bytes_written or 0


def read_pages(
    spark: SparkSession, location: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the response and revisit records from the archives at ``location``.

    The columns are ``page_id`` (null in third-party archives), ``url``, ``record_type``,
    ``record_id``, ``original_id`` (the record a revisit refers to) and ``payload`` (null for
    revisits).
    """
    records = read_records(spark, location, range_bytes).selectExpr(
        "try_cast(fields['page-id'] AS long) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-refers-to'] AS original_id",
        "if(fields['warc-type'] = 'response', payload, NULL) AS payload",
    )
    return records.filter(col("record_type").isin("response", "revisit"))


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join each revisit to its response, adding its page id as ``refers_to`` and ``inherited_cols``.

    These columns are null if the response is not in ``records``. The input is read more than once.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop(*inherited_cols)
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *inherited_cols
    )
    referenced = keep_matching(
        originals, distinct_keys(revisits, "original_id")
    ).dropDuplicates(["original_id"])
    return responses.unionByName(
        join_lookup(revisits, referenced, "original_id"), allowMissingColumns=True
    )


def _build_page_columns() -> list[Column]:
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(isnull("page_id").alias("unnamed"), "page_id", url.alias("url"))
    size = length(payload).alias("size")
    digest = sha2(payload, 256).alias("digest")
    return [page.alias("page"), payload.alias("payload"), size, digest]


def _deduplicate_payloads(pages: ParquetRowScan, min_revisit_bytes: int) -> DataFrame:
    """Return responses with their ``payload`` and revisits with their ``original`` page."""
    metadata = pages.describe(*_build_page_columns()).drop("payload")
    eligible = pin(metadata.filter(col("size") >= min_revisit_bytes))
    groups = eligible.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("n")
    )
    duplicates = join_lookup(
        eligible, pin(groups.filter("n > 1").drop("n")), "digest", how="inner"
    )
    revisits = pin(duplicates.filter("page != original"))
    return union_all([pages.except_at(revisits, *_build_page_columns()), revisits])


def _record(captured_at: datetime) -> Column:
    is_revisit = isnotnull("original")
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    body = when(is_revisit, b"").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _make_record_id(col("page")),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _make_record_id(col("original"))),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "Page-ID": col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    separator = lit(BLANK_LINE)
    return concat(
        warc_header.cast("binary"),
        separator,
        http_header.cast("binary"),
        body,
        separator,
    )


def _make_record_id(page: Column) -> Column:
    """Build a deterministic name-based UUID, so that retried tasks write identical records."""
    name_hash = sha2(concat_ws(" ", page["page_id"], page["url"], "digest"), 256)
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _write_partition(
    folder_uri: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch.column(0))
    if first := next(records, None):
        name = f"part-{TaskContext.get().partitionId():06d}"
        size = write_file(folder_uri, name, chain([first], records), compress)
        yield pa.record_batch({"size": [size]})
