"""Tests for ZIP directory parsing against the standard library, and for web archive round trips."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from inkmill.llm import archives, queries
from inkmill.llm.zip_directory import iter_members
from tests.helpers import rows, sample_library_path
from tests.llm.helpers import EDGE_CASE_TEXTS, random_text, sample_rows, write_tables

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_zip(contents, comment=b"", deflated=()):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in contents.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 20])
def test_locates_members_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"x" * 100, "é/b": b"PK\x05\x06 inside", "empty": b""}
    data = build_zip(contents, comment=b"PK\x05\x06" + b"decoy" * 9)
    assert (b"PK\x06\x06" in data) == (zip64_from == 20)
    members = iter_members(pa.BufferReader(data))
    assert {
        member.name: data[member.start :][: member.size] for member in members
    } == contents


def test_reads_member_count_above_16_bit_limit():
    data = build_zip(dict.fromkeys(map(str, range(66_000)), b""))
    assert sum(1 for _ in iter_members(pa.BufferReader(data))) == 66_000


def test_rejects_corrupt_zip_files():
    # Deliberately corrupt a valid archive in several ways.
    valid_zip = build_zip({"a": b"text"})
    for data in (
        b"",
        valid_zip[:-5],
        valid_zip.replace(b"PK\x01\x02", b"PK??"),
        valid_zip[3:],
    ):
        with pytest.raises(ValueError):
            list(iter_members(pa.BufferReader(data)))


def test_round_trip_stores_duplicates_as_revisits(spark, tmp_path, at_both_sizes):
    # Synthetic test data: a payload and a URL that imitate WARC headers.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = random_text(0, 300_000)
    input_rows = [
        (5, "http://a.example/x y\r\nWARC-Type: forged", warc_like_html),
        (3, None, warc_like_html),
        (None, "http://a.example/", warc_like_html),
        (7, "", None),
        (8, "no scheme", ""),
        *[(9, "http://b.example/", large_html)] * 2,
    ]
    pages = spark.createDataFrame(input_rows, PAGES_SCHEMA).selectExpr(
        "*", "0 AS digest", "0 AS payload"
    )
    output_dir = str(tmp_path / "new crawl")
    packages = archives.write_packages(pages, output_dir, records_per_member=2)
    assert packages.count() == len(list((tmp_path / "new crawl").iterdir()))
    records = archives.read_records(
        archives.locate_records(archives.find_packages(spark, output_dir), 50), 300
    )
    assert rows(records.filter("record_type = 'response'"), "page_id", "payload") == [
        (3, warc_like_html.encode()),
        (7, b""),
        *[(9, large_html.encode())] * 2,
    ]
    resolved = archives.resolve_revisits(records)
    payload_size = len(warc_like_html.encode())
    assert rows(
        resolved, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == [
        (None, payload_size, digest(warc_like_html), 3),
        (3, payload_size, digest(warc_like_html), None),
        (5, payload_size, digest(warc_like_html), 3),
        (7, 0, digest(""), None),
        (8, 0, digest(""), 7),
        *[(9, len(large_html), digest(large_html), None)] * 2,
    ]
    assert all(zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*/*"))
    with pytest.raises(FileExistsError):
        archives.write_packages(pages, output_dir)


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, None, "ab"[: 1 + n // 2]) for n in range(4)], PAGES_SCHEMA
    )
    packages = archives.write_packages(
        pages, str(tmp_path / "out"), min_revisit_bytes=2
    )
    records = archives.read_records(archives.locate_records(packages))
    assert rows(records.filter("record_type = 'revisit'"), "page_id") == [(3,)]


def test_reads_external_packages_with_compressed_indexes_and_invalid_entries(
    spark, tmp_path
):
    # Synthetic test data: two index entries deliberately point to nonexistent records.
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    locations = [("a.warc", 0), ("a.warc", 5), ("missing.warc", 0)]
    index_lines = [
        f"example)/ 2020 {json.dumps({'filename': name, 'offset': offset, 'length': len(record)})}\n".encode()
        for name, offset in locations
    ]
    indexes = {
        "i.cdx": b"".join(index_lines),
        "i.cdx.gz": b"".join(map(gzip.compress, index_lines)),
    }
    for name, index in indexes.items():
        data = build_zip({"archive/a.warc": record, name: index}, deflated=["i.cdx"])
        (tmp_path / f"{name}.zip").write_bytes(data)
    located = archives.locate_records(archives.find_packages(spark, str(tmp_path)))
    actual = archives.read_records(located).selectExpr(
        "record_type", "payload", "error IS NULL"
    )
    assert rows(actual) == [(None, None, False)] * 4 + [("resource", b"hi", True)] * 2

    (tmp_path / "unindexed.zip").write_bytes(build_zip({"a.warc": record}))
    with pytest.raises(ValueError, match="unindexed.zip needs an index"):
        archives.locate_records(archives.find_packages(spark, str(tmp_path)))


def test_writes_unique_payloads_without_shuffling(spark, tmp_path, nothing_is_small):
    pages = spark.range(4000, numPartitions=4).selectExpr(
        "id AS page_id", "'' AS url", "string(if(id % 3 = 0, 0, id)) AS html"
    )
    packages = archives.write_packages(pages, f"{tmp_path}/crawl")
    records = archives.read_records(archives.locate_records(packages))
    unique_pages = rows(records.filter("page_id % 3 != 0"), "page_id", "package")
    # The shuffle partitions are numbered first, followed by the four input partitions.
    partition_offset = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled_ids = [
        n
        for n, package in unique_pages
        if not package.endswith(f"{partition_offset + n // 1000:06d}.wacz")
    ]
    assert len(shuffled_ids) < 0.02 * len(unique_pages)


def test_round_trip_query_returns_every_page(spark):
    pages = sorted(sample_rows("sf0.01", "pages", "page_id", "html"))
    expected = [
        (n, len(html.encode()), digest(html), "response", None, None)
        for n, html in pages
    ]
    assert (
        rows(queries.archive_round_trip(spark, sample_library_path("sf0.01")))
        == expected
    )


def test_round_trip_query_handles_edge_cases(spark, tmp_path, nothing_is_small):
    pages = [(page_id, text, text) for page_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    expected = []
    for page_id, _, html in pages:
        original_id = min(
            n for n, _, other_html in pages if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len((html or "").encode()), digest(html), *type_and_ref, None)
        )
    data_dir = write_tables(spark, tmp_path, pages=(pages, PAGES_SCHEMA))
    assert rows(queries.archive_round_trip(spark, data_dir)) == expected
