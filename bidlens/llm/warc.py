"""Write pages to WARC archives and read them back, recovering from corruption.

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS, Azure), so no archive
has to fit in memory. Very large archives are split across tasks.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidlens.functions.columns import alias_columns
from bidlens.llm.arrays import chunk_slices
from bidlens.llm.frames import column, columns_except, look_up, ship_package
from bidlens.llm.warc_format import (
    END_OF_HEADER,
    CorruptRange,
    Record,
    gzip_member,
    format_sha1_digest,
    serialize_record,
    find_split_offsets,
    recover_records,
    probe_range,
)
from bidlens.scale.joins import get_first_per_key, skew_join
from bidlens.scale.staging import (
    get_shuffle_partitions,
    stage_table,
    stage_with_metrics,
)
from bidlens.sources.files import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The header fields that become columns when an archive is read.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
}
ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
    }
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)
_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["records", "bytes", "largest_record"], pa.int64())
)
_RANGE_SCHEMA = pa.schema({"path": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PROBE_SCHEMA = pa.schema(
    {"path": pa.string()} | dict.fromkeys(["end", "first", "left_off"], pa.int64())
)
_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return a manifest of the archives.

    The manifest has one row per archive, with `path`, `records`, `bytes` and `largest_record`, the
    uncompressed size that `read_archives` must allow to read all of the archive's records.

    Payloads of at least `min_revisit_bytes` are deduplicated: among pages with identical payloads,
    the one with the largest id is written as a response and the rest as revisits of it. All other
    pages are responses. Each task writes one archive to `output_dir`, which must not already
    contain any. An archive is renamed to its final path only when complete, and a retried task
    overwrites it.

    A null html is written as an empty payload, and payloads are never truncated. A null id or url
    omits that field; whitespace and non-ASCII characters in a url are percent-encoded. Duplicate
    rows produce duplicate records, other columns are ignored, and empty input writes no archives.
    """
    spark = pages.sparkSession
    if Location(spark, f"{output_dir}/*.warc*").names():
        raise FileExistsError(f"there are archives in {output_dir} already")
    ship_package(spark)
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals, metrics = stage_with_metrics(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*alias_columns(original="max(page_id)", copies="count(*)"))
        .where("copies > 1"),
        count="count(*)",
    )
    records = look_up(payloads, originals, metrics["count"], ["content"]).selectExpr(
        "string(page_id)",
        "make_valid_utf8(url) AS url",
        "unhex(sha1(payload)) AS digest",
        "length(payload) AS size",
        "string(nullif(original, page_id)) AS revisits",
        "if(revisits IS NULL, payload, X'') AS payload",
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, Location(spark, output_dir).uri(), timestamp, compress
    )
    return stage_table(
        records.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of every file in a directory or matching a glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS path")
    )


def read_archives(
    archives: DataFrame, largest_record: int = 1 << 28, range_bytes: int = 1 << 31
) -> DataFrame:
    """Read each `path` into one `ENTRY_SCHEMA` row per valid record or corrupt byte range.

    Files may be uncompressed, one gzip member per record, or a mix. Each record's gzip checksum,
    version line, header, length and block digest are validated. On failure, reading resumes at the
    next member or version line that passes, and the skipped bytes are reported as one row with
    only `path`, `offset`, `length` and `damage` set. A record or member larger than
    `largest_record` bytes is reported the same way. `payload` is the block without its HTTP header.

    A file larger than `range_bytes` is read in parallel ranges of about that size and gives the
    same rows as a sequential read. Finding the split offsets takes an extra pass over the file, so
    the default leaves typical 1 GB archives unsplit.

    Missing fields are null. Empty files and null paths produce no rows, paths are deduplicated,
    and other columns are ignored.
    """
    ship_package(archives.sparkSession)
    paths = _repartition_work(archives.select("path").dropna()).distinct()
    is_large = f"end > {range_bytes}"
    ranges, metrics = stage_with_metrics(
        paths.mapInArrow(_whole_file_ranges, from_arrow_schema(_RANGE_SCHEMA)),
        large=f"count_if({is_large})",
    )
    if metrics["large"]:
        splits = _split_files(ranges.where(is_large), largest_record, range_bytes)
        ranges = ranges.where(f"NOT {is_large}").union(splits)
    read_partition = partial(_read_ranges, largest_record)
    return _repartition_work(ranges).mapInArrow(
        read_partition, from_arrow_schema(ENTRY_SCHEMA)
    )


def get_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of `read_archives`."""
    return entries.where("damage IS NULL").drop("damage")


def get_corrupt_ranges(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that failed validation in `read_archives`."""
    return entries.where("damage IS NOT NULL").select(
        "path", "offset", "length", "damage"
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited_columns` from the response it references.

    The response's page id is added as `refers_to`. All of these columns are null if the response
    is missing. Other records keep their values and get a null `refers_to`.
    """
    values = F.struct(*map(column, inherited_columns))
    staged = stage_table(
        records.select(
            F.struct(*columns_except(records, [*inherited_columns, "refers_to"])).alias(
                "row"
            ),
            values.alias("own"),
            F.expr("record_type <=> 'revisit'").alias("revisit"),
            "record_id",
            "page_id",
            "refers_to_record",
        )
    )
    non_revisits = staged.where("NOT revisit")
    responses = get_first_per_key(non_revisits, ["record_id"], ["page_id"]).selectExpr(
        "record_id AS refers_to_record", "own", "page_id AS refers_to"
    )
    revisits = staged.where("revisit").select("row", "refers_to_record")
    resolved = skew_join(revisits, responses, ["refers_to_record"], "left")
    return resolved.select("row.*", "own.*", "refers_to").union(
        non_revisits.select("row.*", "own.*", F.lit(None))
    )


def _write_archive(
    output_dir: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
    fs, dir_path = _resolve_filesystem(output_dir)
    fs.create_dir(dir_path)
    temp_path = f"{dir_path}/_unfinished-{uuid.uuid4().hex}"
    n_records = 0
    largest_record = 0
    with fs.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first_batch], batches):
            for chunk in chunk_slices(batch["payload"], _BATCH_BYTES):
                serialized = [
                    _serialize_page(page, date) for page in batch[chunk].to_pylist()
                ]
                largest_record = max([largest_record, *map(len, serialized)])
                file.write(
                    b"".join(map(gzip_member, serialized) if compress else serialized)
                )
            n_records += len(batch)
        size = file.tell()
    fs.move(temp_path, f"{dir_path}/{name}")
    yield pa.record_batch(
        [[f"{output_dir}/{name}"], [n_records], [size], [largest_record]],
        _MANIFEST_SCHEMA,
    )


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: str | None) -> str:
        name = f"{page['digest'].hex()}/{page_id!r}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    is_revisit = page["revisits"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "WARC-Refers-To": make_record_id(page["revisits"]) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"] and quote(page["page_id"], safe=punctuation),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % page["size"] + END_OF_HEADER + page["payload"]
    return serialize_record(fields, block, compress=False)


def _repartition_work(df: DataFrame) -> DataFrame:
    """Repartition explicitly: each row looks tiny to Spark but represents a file's worth of work."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)


def _whole_file_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path,) in _rows(batches):
        with _open_input_file(path) as file:
            yield pa.record_batch([[path], [0], [file.size()]], _RANGE_SCHEMA)


def _split_files(files: DataFrame, largest: int, range_bytes: int) -> DataFrame:
    """Split files at record boundaries: probe fixed-size ranges in parallel, then check in order."""

    def probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in _rows(batches):
            with _open_input_file(path) as file:
                first_valid, next_offset = probe_range(file, largest, start, end)
            yield pa.record_batch(
                [[path], [end], [first_valid], [next_offset]], _PROBE_SCHEMA
            )

    def resolve_splits(probes: pa.Table) -> pa.Table:
        path = probes["path"][0].as_py()
        with _open_input_file(path) as file:
            offsets = find_split_offsets(
                file, largest, sorted(_rows(probes.drop_columns("path").to_batches()))
            )
        return pa.table(
            [[path] * (len(offsets) - 1), offsets[:-1], offsets[1:]], _RANGE_SCHEMA
        )

    starts = files.selectExpr(
        "path", "end", f"explode(sequence(0, end - 1, {range_bytes})) AS at"
    )
    fixed_ranges = starts.selectExpr(
        "path", "at AS start", f"least(at + {range_bytes}, end) AS end"
    )
    probes = _repartition_work(fixed_ranges).mapInArrow(
        probe_ranges, from_arrow_schema(_PROBE_SCHEMA)
    )
    return probes.groupBy("path").applyInArrow(
        resolve_splits, from_arrow_schema(_RANGE_SCHEMA)
    )


def _read_ranges(
    largest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, start, end in _rows(batches):
        with _open_input_file(path) as file:
            rows, buffered_bytes = [], 0
            for entry in recover_records(file, largest, start, end):
                rows.append(_build_entry(path, entry))
                buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)


def _build_entry(path: str, found: Record | CorruptRange) -> dict:
    location = {"path": path, "offset": found.offset, "length": found.length}
    if isinstance(found, CorruptRange):
        return location | {"damage": found.damage}
    is_http = found.fields.get("content-type", "").startswith("application/http")
    payload = found.block.partition(END_OF_HEADER)[2] if is_http else found.block
    fields = {name: found.fields.get(field) for name, field in _FIELD_COLUMNS.items()}
    return location | fields | {"payload": payload}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
