from __future__ import annotations

import gzip
import time
from collections import Counter
from random import Random

import pytest

from chartsweep.llm import stored_rows
from chartsweep.llm.warc import read_pages, resolve_revisits, write_pages
from chartsweep.llm.warc_files import open_range, write_file
from chartsweep.llm.warc_reader import read_records
from tests.llm.corpora import noting_shuffles
from tests.support import NO_BROADCAST, to_multiset, configured, create_df

PAGE_SCHEMA = "page_id long, url string, html string, payload string, digest string, original string"


def record(block):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: one\r\n two\r\ncontent-length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


def payloads_with_embedded_records():
    """Build synthetic payloads embedding chains of WARC records, some ending on a real record boundary."""
    rng = Random(0)
    embedded = record(b"inner") * 20
    compressed = gzip.compress(record(b"x")) * 9
    blocks = [embedded, record(embedded)[:-4], b"WARC/1.1\r\n" * 50, b"", compressed]
    return [*blocks, *(rng.randbytes(rng.randrange(900)) for _ in range(30)), *blocks]


@pytest.mark.parametrize(
    ("zipped", "range_bytes"), [(False, 211), (True, 977), (False, 1 << 20)]
)
def test_embedded_records_are_treated_as_payload(spark, tmp_path, zipped, range_bytes):
    blocks = payloads_with_embedded_records()
    serialized = [
        gzip.compress(record(block), 0) if zipped else record(block) for block in blocks
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(serialized))
    (tmp_path / "empty.warc").touch()
    actual = read_records(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [(row.payload, row.length) for row in actual] == list(
        zip(blocks, map(len, serialized))
    )
    assert actual[0].fields["x-note"] == "one two"


@pytest.mark.parametrize("range_bytes", [len(record(b"good")), 1 << 20])
def test_truncated_record_raises_unless_strict_is_disabled(
    spark, tmp_path, range_bytes
):
    (tmp_path / "cut.warc").write_bytes(record(b"good") * 2 + record(b"lost")[:-9])
    with pytest.raises(Exception, match="No whole record starts at offset"):
        read_records(spark, str(tmp_path), range_bytes).collect()
    lenient_df = read_records(spark, str(tmp_path), range_bytes, strict=False)
    assert to_multiset(lenient_df, "payload") == {b"good": 2}


@pytest.mark.parametrize(
    "content", [record(b"one") + record(b"two"), record(b"cut short")[:-9]]
)
def test_gzip_member_must_contain_exactly_one_record(spark, tmp_path, content):
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match="No whole record starts at offset 0"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_parses_header_with_many_lines(spark, tmp_path, packed):
    lines = b"".join(b"X-%d: quotes WARC/1.0\r\n" % i for i in range(5000))
    long_record = record(b"body").replace(b"X-Note", lines + b"X-Note")
    (tmp_path / "long.warc").write_bytes(packed(long_record) + packed(record(b"next")))
    actual = read_records(spark, str(tmp_path), 50_000).selectExpr(
        "payload", "size(fields)"
    )
    assert to_multiset(actual) == {(b"body", 5003): 1, (b"next", 3): 1}


def test_overlapping_headers_are_scanned_in_linear_time(tmp_path):
    # Synthetic worst case: every line starts a header that extends to the end of the payload.
    content = record(b"X: WARC/1.0\r\n" * 200_000)
    path = tmp_path / "hostile.warc"
    path.write_bytes(content)
    start_time = time.process_time()
    with open_range(path.as_uri(), 0, len(content)) as reader:
        assert list(reader.candidates()) == [(0, len(content))]
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compress):
    large_html = "é" * 50
    small_html = "x" * 99
    embedded_warc = record(b"quoted").decode() * 3
    responses = [
        (1, "https://example.org/", large_html),
        (1, "https://example.org/", large_html),
        (2, None, None),
        (3, "https://example.org/" + "long" * 2000, ""),
        (4, "https://example.org/\r\nContent-Length: 0\r\n\r\n", small_html),
        (5, "", small_html),
        (6, "https://example.org/quoting", embedded_warc),
        (None, "https://example.org/huge", "<p>text</p>" * 30_000),
    ]
    revisits = [
        (page_id, "https://example.org/copy", large_html)
        for page_id in (None, *range(10, 30))
    ]
    output_dir = f"{tmp_path}/new archives"
    with configured(spark, NO_BROADCAST):
        bytes_written = write_pages(
            create_df(spark, PAGE_SCHEMA, revisits + responses),
            output_dir,
            compress=compress,
        )
        records = read_pages(spark, output_dir, range_bytes=1 << 16)
        actual = to_multiset(
            resolve_revisits(records, "payload"), "page_id", "payload", "refers_to"
        )
    expected = [
        (page_id, (html or "").encode(), None) for page_id, _, html in responses
    ]
    expected += [(page_id, large_html.encode(), 1) for page_id, _, _ in revisits]
    assert actual == Counter(expected)
    archives = [
        path.read_bytes() for path in (tmp_path / "new archives").glob("*.warc*")
    ]
    assert sum(map(len, archives)) == bytes_written
    assert (
        b"".join(map(gzip.decompress, archives) if compress else archives).count(
            large_html.encode()
        )
        == 2
    )


@pytest.mark.parametrize("allowance", [stored_rows.BROADCAST_BYTES, 1])
def test_payloads_are_not_shuffled_regardless_of_broadcast_limit(
    spark, tmp_path, monkeypatch, allowance
):
    monkeypatch.setattr(stored_rows, "BROADCAST_BYTES", allowance)
    html_expr = "lpad(string(if(id % 3 = 0, 0, id)), 150) AS html"
    pages = spark.range(0, 900, numPartitions=3).selectExpr(
        "id AS page_id", "'' AS url", html_expr
    )
    with noting_shuffles() as shuffled:
        write_pages(pages, f"{tmp_path}/archives", compress=False)
    assert "digest" in shuffled and not shuffled & {"html", "payload"}
    archive_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("archives/*.warc")
    )
    assert archive_bytes.count(b"WARC-Type: revisit") == 299
    assert archive_bytes.count(b"utf-8\r\nContent-Length: 150\r\n") == 900


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_pages(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))


def test_failed_and_retried_tasks_write_each_record_exactly_once(spark, tmp_path):
    def fail_after_first_record():
        yield record(b"one")
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_file(
            tmp_path.as_uri(), "part-0", fail_after_first_record(), compress=True
        )
    for _ in range(2):
        write_file(
            tmp_path.as_uri(), "part-0", map(record, [b"one", b"two"]), compress=True
        )
    assert to_multiset(read_records(spark, str(tmp_path)), "payload") == {
        b"one": 1,
        b"two": 1,
    }
