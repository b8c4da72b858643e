"""Test WARC round trips and that only top-level records are read, regardless of split boundaries."""

import gzip
import hashlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from foldwise.llm.jobs import ARCHIVED_PAGES_SQL, archive_pages
from foldwise.llm.warc_reader import UNREADABLE, read_warc
from foldwise.llm.warc_records import Storage
from foldwise.llm.warc_writer import write_warc
from tests.llm.texts import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: %d"
        % len(block)
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)


def test_round_trip_with_revisits(spark, as_folder):
    large = "é" * 500
    nested = (record(b"inner") * 30).decode()
    htmls = [
        None,
        "",
        large,
        large,
        large,
        "x" * 999,
        "x" * 999,
        nested,
        generate_text(0, 800_000),
        nested,
    ]
    urls = [
        None,
        "https://example.org/\r\n\r\nWARC/1.1",
        *["https://example.org/ü"] * 8,
    ]
    rows = [*zip(range(10), urls, htmls), (2, None, large), (None, None, large)]
    folder = as_folder(
        pages=with_conflicting_columns(
            spark.createDataFrame(rows, PAGE_SCHEMA), "digest", "refers_to"
        )
    )
    revisits = {2: ("revisit", 4), 3: ("revisit", 4), 7: ("revisit", 9)}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in sorted(
            rows, key=lambda row: 99 if row[0] is None else row[0]
        )
        for payload in [(html or "").encode()]
    ]
    records_df = archive_pages(spark, folder)
    assert [
        tuple(row) for row in collect_sorted_by_id(records_df, "page_id")
    ] == expected
    pages = duckdb.read_parquet(f"{folder}/pages.parquet/*.parquet")
    assert_same_rows(records_df, pa.table(pages.query("pages", ARCHIVED_PAGES_SQL)))


def test_output_conforms_to_warc_spec(spark, tmp_path):
    folder = tmp_path / "two words"
    write_warc(
        spark.createDataFrame([(7, "https://example.org/", "<p>é</p>")], PAGE_SCHEMA),
        str(folder),
    )
    (archive,) = folder.glob("*.warc.gz")
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1"
        and {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI"}
        < fields.keys()
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )
    assert int(fields["Content-Length"]) == len(block) - 4
    assert read_warc(spark, str(folder)).first().payload == "<p>é</p>".encode()
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(folder))


@pytest.mark.parametrize("split_bytes", [257, 10**6])
def test_records_inside_payloads_are_rejected(spark, tmp_path: Path, split_bytes):
    def to_gzip_member(content: bytes) -> bytes:
        return gzip.compress(content, compresslevel=0)

    # The third block ends with a nested record that shares the outer terminator, so a top-level record follows it.
    blocks = [
        b"",
        record(b"inner") * 12,
        b"x" + record(b"rejoins")[:-4],
        to_gzip_member(record(b"member")) * 8,
    ]
    blocks.append(bytes(range(256)) * 3)
    expected = set()
    for name, encode in (("plain.warc", bytes), ("members.warc.gz", to_gzip_member)):
        parts = [encode(record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(parts))
        expected |= {
            (name, sum(map(len, parts[:i])), "resource", block)
            for i, block in enumerate(blocks)
        }
    # Intentionally invalid inputs: a truncated archive, a non-WARC file, and an archive gzipped as a single member.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 9)[:-20]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive " + record(b"inner"))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record(b"one") * 2))
    (tmp_path / "empty.warc").touch()
    expected |= {
        ("cut.warc", 0, "resource", b"whole"),
        ("cut.warc", len(record(b"whole")), UNREADABLE, None),
    }
    expected |= {
        (name, 0, UNREADABLE, None) for name in ("other.warc", "whole.warc.gz")
    }

    rows = read_warc(spark, str(tmp_path), split_bytes).collect()
    assert {
        (Path(row.path).name, row.offset, row.record_type, row.payload) for row in rows
    } == expected
    assert len(rows) == len(expected) and {
        row.fields["note"] for row in rows if row.fields
    } == {"one two"}


def test_empty_input_produces_no_records(spark, as_folder):
    assert (
        archive_pages(
            spark, as_folder(pages=spark.createDataFrame([], PAGE_SCHEMA))
        ).collect()
        == []
    )


def test_storage_uses_session_s3_config(spark):
    session = spark.newSession()
    # These are dummy credentials; the test never opens an S3 object.
    for name, value in {
        "access.key": "made-up",
        "secret.key": "made-up",
        "endpoint.region": "eu-west-3",
    }.items():
        session.conf.set(f"fs.s3a.{name}", value)
    filesystem, path = Storage.of(session).locate("s3a://example/a b.warc")
    assert (filesystem.type_name, filesystem.region, path) == (
        "s3",
        "eu-west-3",
        "example/a b.warc",
    )
