"""Tests for reading corpus dumps and removing wrappers (headers and footers), using synthetic files."""

from __future__ import annotations

import gzip
import random
import re

import pytest

from inkmill import cli
from inkmill.jobs.deliveries import store_bodies
from inkmill.operators.wrappers import WrapperSettings, label_parts, detect_wrappers
from inkmill.sources.dumps import read_dump
from inkmill.sources.library import Library
from inkmill.sources.outputs import latest_release
from tests.helpers import (
    final_plan,
    rows,
    sample_library_path,
    session_settings,
    partition_row_counts,
)

FILES_SCHEMA = "file_id bigint, work_id bigint, content string"
UTF8_BOM = "\N{BYTE ORDER MARK}".encode()

DUMP = (
    "before any work\r\n*** WORK 7\né€🙂\r\n\r\n\nlone\rCR\r\r\n*** WORK -3\r\n*** WORK 8\n"
    "*** WORK 9 \n*** WORK 99999999999999999999\n\ufeffkept\n*** WORK 7\nagain\r\n"
).encode() + b"\xff\xfe\n"


def reference_read_dump(data: bytes) -> list[tuple]:
    records, work_id, line_number = [], None, 0
    for line in re.compile(rb"[^\n]*\n|[^\n]+").finditer(
        data, len(UTF8_BOM) * data.startswith(UTF8_BOM)
    ):
        text = re.sub(rb"\r?\n", b"", line[0]).decode(errors="replace")
        line_number = line_number + 1
        if marker := re.fullmatch(r"\*\*\* WORK (-?[0-9]{1,18})", text):
            work_id, line_number = int(marker[1]), 0
        else:
            records.append((line.start(), work_id, line_number, text))
    return records


@pytest.mark.parametrize("split_bytes", [1, 7, 10**6])
def test_dump_can_be_split_at_any_byte_offset(spark, tmp_path, split_bytes):
    (tmp_path / "dump.txt").write_bytes(DUMP)
    lines_df = read_dump(spark, f"{tmp_path}/dump.txt", split_bytes=split_bytes)
    assert rows(lines_df) == reference_read_dump(DUMP)


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"\n",
        b"a\r",
        UTF8_BOM,
        UTF8_BOM + b"*** WORK 1\na",
        UTF8_BOM + b"a\r\n",
        b"a\n*** WORK 2\r",
    ],
)
def test_handles_edge_cases_at_start_and_end_of_dump(
    spark, tmp_path, data, nothing_is_small
):
    (tmp_path / "dump.txt").write_bytes(data)
    assert rows(
        read_dump(spark, f"{tmp_path}/dump.txt", split_bytes=8)
    ) == reference_read_dump(data)


def test_single_work_is_read_across_partitions_without_shuffle(spark, tmp_path):
    data = b"*** WORK 1\n" + b"".join(b"line %d\r\n" % i for i in range(100_000))
    (tmp_path / "dump.txt").write_bytes(data)
    lines_df = read_dump(spark, f"{tmp_path}/dump.txt", split_bytes=200_000)
    assert rows(lines_df) == reference_read_dump(data)
    assert max(partition_row_counts(lines_df)) < 20_000
    assert "hashpartitioning" not in final_plan(lines_df)


def test_dump_splits_respect_max_partition_bytes(spark, tmp_path):
    data = b"*** WORK 1\n" + b"".join(b"line %d\r\n" % i for i in range(10_000))
    (tmp_path / "dump.txt").write_bytes(data)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        lines_df = read_dump(spark, f"{tmp_path}/dump.txt")
    assert rows(lines_df) == reference_read_dump(data)
    assert max(partition_row_counts(lines_df)) < 2_000


def test_rejects_compressed_dump(spark, tmp_path):
    (tmp_path / "dump.txt.gz").write_bytes(gzip.compress(b"line\n" * 1000))
    with pytest.raises(ValueError, match="uncompressed"):
        read_dump(spark, f"{tmp_path}/dump.txt.gz")


def test_cli_accepts_custom_marker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "dump.txt").write_text("[№ 4]\n*** WORK 5\n", encoding="utf-8")
    options = ["--file", f"{tmp_path}/dump.txt", "--marker", "[№ {work_id}]"]
    cli.main(["load-dump", str(tmp_path), f"{tmp_path}/output", *options])
    release = latest_release(spark, f"{tmp_path}/output")
    assert rows(release.read("lines")) == [(8, 4, 1, "*** WORK 5")]


def book(work_id: int) -> list[str]:
    """Generate a book's body lines. All books share the same headings, even at the start and end."""
    rng = random.Random(work_id)
    prose = ["".join(rng.choices("abcdefgh", k=20)) for _ in range(rng.randint(1, 6))]
    return ["", "CHAPTER 1", *prose, "", "CHAPTER 2", prose[0].upper(), "THE END", " "]


def wrappers_of(file_id: int, work_id: int) -> tuple[list[str], list[str]]:
    """Return ``(header, footer)`` in one of three supplier formats: short, long licence, or none."""
    if file_id % 5 < 3:
        optional_lines = [f"Checked {work_id} times"] * (file_id % 2)
        return ["=====", f"Title: {book(work_id)[2]}", "", *optional_lines, "====="], [
            "Fin",
            "Go well",
        ]
    if file_id % 5 == 3:
        return [f"Scan {file_id}", *(f"Clause {'i' * n}" for n in range(1, 200))], []
    return [], []


def build_labelled_files(
    id_pairs: list[tuple[int, int]], build_wrapper=wrappers_of
) -> tuple[list[tuple], list[tuple]]:
    files, labelled_lines = [], []
    for file_id, work_id in id_pairs:
        header, footer = build_wrapper(file_id, work_id)
        parts = {
            "header": header,
            "body": book(work_id) if work_id else [],
            "footer": footer,
        }
        lines = [(text, part) for part, texts in parts.items() for text in texts]
        files.append(
            (file_id, work_id, "\ufeff" + "\r\n".join(text for text, _ in lines))
        )
        labelled_lines += [
            (file_id, work_id, i + 1, *line) for i, line in enumerate(lines)
        ]
    return files, sorted(labelled_lines)


def test_removes_all_wrappers_and_preserves_body_lines(spark, tmp_path, at_both_sizes):
    # Work 0 has a wrapper but an empty body, and work 1 accounts for a third of the files.
    files, expected = build_labelled_files([(n, n if n < 60 else 1) for n in range(90)])
    duplicate_body = ["One text", "under many ids", "is still no wrapper"]
    files += [(n, n, "\n".join(duplicate_body)) for n in range(100, 110)] + [
        (200, 1, None),
        (201, 1, ""),
    ]
    expected += [
        (n, n, i + 1, text, "body")
        for n in range(100, 110)
        for i, text in enumerate(duplicate_body)
    ]
    release = store_bodies(spark.createDataFrame(files, FILES_SCHEMA), str(tmp_path))
    assert rows(release.read("lines")) == [
        row[:4] for row in expected if row[4] == "body"
    ]
    assert rows(release.read("removed")) == [
        row for row in expected if row[4] != "body"
    ]
    assert rows(release.read("quarantine"), "file_id") == [(200,), (201,)]

    files, expected = build_labelled_files([(1000, 500), (1001, 501), (1004, 502)])
    new_files_df = spark.createDataFrame(files, FILES_SCHEMA)
    assert rows(label_parts(new_files_df, release.read("wrappers"))) == expected


def test_gap_setting_allows_book_specific_lines_in_wrapper(spark):
    def build_wrapper(file_id: int, work_id: int) -> tuple[list[str], list[str]]:
        header = [
            f"An edition of {book(work_id)[2]}",
            "For anyone",
            book(work_id)[2],
            "Start",
        ]
        return (header if file_id % 4 else []), []

    files, expected = build_labelled_files(
        [(n, n) for n in range(1, 25)], build_wrapper
    )
    files = spark.createDataFrame(files, FILES_SCHEMA)
    settings = WrapperSettings(gap=1)
    labelled_df = label_parts(files, detect_wrappers(files, settings), settings)
    assert rows(labelled_df) == expected
    assert "hashpartitioning" not in final_plan(labelled_df)


def test_detects_no_wrappers_in_unwrapped_books(spark):
    files_df = Library(spark, sample_library_path("sf0.1")).table("book_files")
    assert (
        rows(detect_wrappers(files_df))
        == rows(detect_wrappers(files_df.limit(0)))
        == []
    )
