"""Read and write WACZ-style web archives: ZIP packages of WARC members and their CDXJ indexes.

The reader never extracts a package. It lists each ZIP directory, reads the indexes, and partitions
the records by byte offset, so that many tasks can range-read one package of any size in parallel.
Tasks access packages through ``pyarrow.fs``, which supports local, HDFS and object-store URIs.
"""

from __future__ import annotations

import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sequence,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from inkmill.llm.arrays import SLICE_BYTES, slice_by_size
from inkmill.llm.key_filter import broadcast_or_bloom_join
from inkmill.llm.warc_records import format_index_line, read_record, write_record
from inkmill.llm.workspace import keep, workspace
from inkmill.llm.zip_directory import DEFLATED, STORED, iter_members
from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import broadcast_if_small, repartition_if_few_splits

# Input split size. Records or index lines that start in the same span are read by the same task.
SPAN_BYTES = 4 << 20

_READ_BYTES = 1 << 18
_ROWS_PER_BATCH = 256
_TEXT_FIELDS = [
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "original_id",
    "payload_digest",
]


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    records_per_member: int = 50_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder; return the ``package`` URIs.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records. Only digests are shuffled to
    find duplicates; responses are written from their existing partitions. Each task writes one
    package and renames it into place once complete, so task retries leave no duplicate packages.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Duplicate rows produce identical records. Other columns are ignored, and empty input writes no
    package.
    """
    folder = _create_output_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("name", sha2(to_json(struct("page_id", "url", "digest")), 256))
    sort_key = struct(
        col("page_id").isNull().alias("nameless"), "page_id", "name", "url"
    )
    with workspace(pages.sparkSession) as store:
        metadata = store(
            records.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        originals = metadata.groupBy("digest").agg(F.min(sort_key).alias("original"))
        duplicates = null_safe_join(metadata, originals, ["digest"]).filter(
            "name != original.name"
        )
        revisits = keep(duplicates.select("name", "original").distinct())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(i, _ROWS_PER_BATCH)
            for b in batches
            for i in range(0, len(b), _ROWS_PER_BATCH)
        )
        page_iter = (page for chunk in chunks for page in chunk.to_pylist())
        if first_page := next(page_iter, None):
            package = f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz"
            _write_package(
                package, chain([first_page], page_iter), date, records_per_member
            )
            yield pa.record_batch({"package": [package]})

    return keep(
        broadcast_or_bloom_join(
            repartition_if_few_splits(records, "page_id"), revisits, ["name"], "left"
        )
        .select("page_id", "url", "payload", "name", "original")
        .mapInArrow(write_partition, "package string")
    )


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``package`` URIs in a folder without reading file contents."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).selectExpr(
        "_metadata.file_path package"
    )


def list_members(packages: DataFrame) -> DataFrame:
    """Return ``package, name, method, start, size`` per member. Fails on a corrupt directory."""

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (
            uri for batch in batches for uri in batch["package"].to_pylist()
        ):
            with _open_package(package) as file:
                try:
                    members = [
                        {"package": package, **member._asdict()}
                        for member in iter_members(file)
                    ]
                except ValueError as error:
                    raise ValueError(f"{package}: {error}") from error
            if members:
                yield pa.RecordBatch.from_pylist(members)

    package_uris = _repartition_for_reads(
        packages.select("package").dropna(), "package"
    ).distinct()
    return package_uris.mapInArrow(
        read_directories,
        "package string, name string, method long, start long, size long",
    )


def locate_records(packages: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Return ``package, url, start, length`` for every indexed record.

    Filter the result to read a subset of the records. Raises ``ValueError`` if a WARC member is
    ZIP-compressed or its package has no index.
    """
    members = keep(list_members(packages))
    name = lower("name")
    is_index = name.rlike(r"\.cdxj?(\.gz)?$")
    is_archive = name.rlike(r"\.warc(\.gz)?$")
    unreadable = members.groupBy("package").agg(
        F.max(is_archive & (col("method") != STORED))
        | (F.max(is_archive) & ~F.max(is_index))
    )
    unreadable = unreadable.toDF("package", "unreadable").filter("unreadable")
    if invalid_package := unreadable.agg(F.min("package")).first()[0]:
        raise ValueError(
            f"{invalid_package} needs an index and stored WARC members to be read by range"
        )
    filename = substring_index("name", "/", -1).alias("filename")
    archives = members.filter(is_archive).select("package", filename, "start")
    index_entry = from_json(
        regexp_extract("line", r"(?s)^\S* \d+ (\{.*)", 1),
        "url string, filename string, offset string, length string",
    )
    return (
        _read_index_lines(members.filter(is_index & (col("size") > 0)), span_bytes)
        .select("package", inline(array(index_entry)))
        .dropna(subset="filename")
        .withColumn("filename", substring_index("filename", "/", -1))
        .join(broadcast_if_small(archives), ["package", "filename"], "left")
        .select(
            "package",
            "url",
            (col("start") + col("offset").try_cast("bigint")).alias("start"),
            col("length").try_cast("bigint"),
        )
    )


def read_records(locations: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Range-read and parse the records found by ``locate_records``.

    Returns ``record_id, record_type, page_id, url, date, payload_digest, payload, package, start``.
    A revisit record has an ``original_id`` instead of a payload. A record that is corrupt, or isn't
    at its indexed offset, has only its location and an ``error``.
    """
    fields = [(name, pa.string()) for name in (*_TEXT_FIELDS, "error", "package")]
    schema = pa.schema([*fields, ("start", pa.int64()), ("payload", pa.binary())])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
                for _, span_rows in groupby(
                    batch[row_slice].to_pylist(), itemgetter("package", "span")
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(_read_span(list(span_rows))), schema
                    )

    is_valid = (col("start") >= 0) & (col("length") >= 0)
    byte_ranges = locations.select(
        "package",
        *(
            when(is_valid, col(name)).otherwise(0).alias(name)
            for name in ("start", "length")
        ),
    ).withColumn("span", floor(col("start") / span_bytes))
    ddl_schema = ", ".join(
        [*(f"{name} string" for name, _ in fields), "start bigint, payload binary"]
    )
    return (
        _repartition_for_reads(byte_ranges, "package", "span")
        .sortWithinPartitions("package", "start")
        .mapInArrow(read_partition, ddl_schema)
        .withColumn("page_id", col("page_id").try_cast("bigint"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``, using the original's for a revisit.

    Also adds ``refers_to``, the original's ``page_id``. Both are null if the original is missing.
    """
    metadata = keep(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        metadata.filter(~is_revisit & col("record_id").isNotNull())
        .groupBy(col("record_id").alias("original_id"))
        .agg(
            F.min("payload_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
    )
    revisits = null_safe_join(
        metadata.filter(is_revisit).drop("payload_bytes"),
        originals,
        ["original_id"],
        "left",
    )
    return metadata.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _repartition_for_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE doesn't coalesce small but I/O-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _open_package(package: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(package)
    return filesystem.open_input_file(path)


def _write_package(
    package: str, pages: Iterable[dict], date: str, records_per_member: int
) -> None:
    filesystem, path = FileSystem.from_uri(package)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        for member_id, member_pages in groupby(
            enumerate(pages), lambda pair: pair[0] // records_per_member
        ):
            filename, offset, index_lines = f"data-{member_id}.warc.gz", 0, []
            with zip_file.open(f"archive/{filename}", "w", force_zip64=True) as member:
                for _, page in member_pages:
                    length = member.write(write_record(page, date))
                    index_lines.append(
                        format_index_line(page["url"], date, filename, offset, length)
                    )
                    offset += length
            zip_file.writestr(
                f"indexes/index-{member_id}.cdxj", "".join(sorted(index_lines))
            )
        resources = [
            {"path": info.filename, "bytes": info.file_size}
            for info in zip_file.infolist()
        ]
        manifest = {"profile": "data-package", "created": date, "resources": resources}
        zip_file.writestr("datapackage.json", json.dumps(manifest))
    filesystem.move(temp_path, path)


def _read_index_lines(indexes: DataFrame, span_bytes: int) -> DataFrame:
    """Return ``package, line`` for every index line.

    An uncompressed index is split across tasks; a compressed one is streamed by a single task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (row for batch in batches for row in batch.to_pylist()):
            with _open_package(index["package"]) as file:
                for lines in filter(None, _read_span_lines(file, index, span_bytes)):
                    decoded_lines = [line.decode(errors="replace") for line in lines]
                    package_uris = [index["package"]] * len(decoded_lines)
                    yield pa.record_batch(
                        {"package": package_uris, "line": decoded_lines}
                    )

    is_splittable = (col("method") == STORED) & ~lower("name").endswith(".gz")
    span_offsets = sequence(
        lit(0), when(is_splittable, col("size") - 1).otherwise(0), lit(span_bytes)
    )
    spans = indexes.withColumn("plain", is_splittable).withColumn(
        "skip", explode(span_offsets)
    )
    return _repartition_for_reads(spans, "package", "name", "skip").mapInArrow(
        read_partition, "package string, line string"
    )


def _read_span_lines(
    file: pa.NativeFile, index: dict, span_bytes: int
) -> Iterator[list[bytes]]:
    """Yield batches of the index lines that start in ``(skip, skip + span_bytes]``.

    The first span also includes the index's first line. A compressed index is read in full.
    """
    skip = index["skip"]
    end = index["start"] + index["size"]
    read_offsets = range(index["start"] + skip, end, _READ_BYTES)
    blocks = (
        file.read_at(min(_READ_BYTES, end - offset), offset) for offset in read_offsets
    )
    if index["method"] == DEFLATED:
        blocks = _decompress_blocks(blocks, -zlib.MAX_WBITS)
    elif index["method"] != STORED:
        raise ValueError(
            f"{index['package']}: {index['name']} has an unknown compression method"
        )
    if index["name"].lower().endswith(".gz"):
        blocks = _decompress_blocks(blocks, 16 + zlib.MAX_WBITS)
    position, partial_line = 0, b""
    for block in chain(blocks, [b"\n"]):
        *lines, partial_line = (partial_line + block).split(b"\n")
        span_lines = []
        for line in lines:
            if index["plain"] and position > span_bytes:
                yield span_lines
                return
            if position or not skip:
                span_lines.append(line)
            position += len(line) + 1
        yield span_lines


def _decompress_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, one block at a time."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(block)
            block = decompressor.unused_data


def _read_span(locations: list[dict]) -> Iterator[dict]:
    """Fetch neighbouring records from one package with a single range read."""
    with _open_package(locations[0]["package"]) as file:
        start = min(file.size(), locations[0]["start"])
        end = min(
            file.size(),
            max(location["start"] + location["length"] for location in locations),
        )
        data = file.read_at(end - start, start)
    for location in locations:
        offset = location["start"] - start
        try:
            yield location | read_record(data[offset : offset + location["length"]])
        except (ValueError, OSError, EOFError, zlib.error) as error:
            yield location | {"error": str(error)}
