"""Tests that pages round-trip through WARC archives and corruption loses only the affected records.

All pages and corrupt data are synthetic.
"""

import gzip
from datetime import UTC, datetime
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlens.functions.columns import create_literal_df
from bidlens.llm import frames, warc
from bidlens.llm.warc_format import (
    CorruptRange,
    Record,
    serialize_record,
    find_split_offsets,
    recover_records,
    probe_range,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted

BLOCKS = [Random(n).randbytes(40 * n) + b"WARC/1.1\r\n\x1f\x8b\x08" for n in range(6)]


def make_record(number: int, block: bytes, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<n:{number}>",
        "WARC-Date": "2025",
    }
    return serialize_record(fields, block, compress)


def read_salvaged_records(
    data: bytes, largest: int = 1 << 30
) -> list[Record | CorruptRange]:
    return list(recover_records(pa.BufferReader(data), largest))


def create_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.booleans(), min_size=6, max_size=6), st.data())
def test_recovers_all_intact_records_and_accounts_for_every_byte(compress_flags, data):
    records = [
        make_record(n, *args) for n, args in enumerate(zip(BLOCKS, compress_flags))
    ]
    archive = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    start = data.draw(st.integers(0, len(archive)))
    end = data.draw(st.integers(start, start + 300))
    corrupted = archive[:start] + data.draw(st.binary(max_size=30)) + archive[end:]
    entries = read_salvaged_records(corrupted)
    boundaries = list(accumulate((entry.length for entry in entries), initial=0))
    assert [entry.offset for entry in entries] + [len(corrupted)] == boundaries
    intact_blocks = {
        b
        for b, r, e in zip(BLOCKS, records, end_offsets)
        if e <= start or e - len(r) >= end
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )


@pytest.mark.parametrize(
    ("broken", "damage"),
    [
        (make_record(1, b"abc", True)[:-8] + bytes(8), "gzip member is corrupt"),
        (gzip.compress(b"no record"), "gzip member holds no record"),
        (make_record(1, b"abc", False).replace(b"abc", b"abd"), "block digest differs"),
        (
            make_record(1, b"abc", False).replace(b"h: 3", b"h: 9"),
            "does not end at its content length",
        ),
        (
            make_record(1, b"abc", False).replace(b"h: 3", b"h: -3"),
            "content length is no number",
        ),
        (
            make_record(1, b"abc", False).replace(b"WARC-Date", b"Day"),
            "required field is missing",
        ),
        (make_record(1, bytes(2000), True), "too large"),
        (bytes(5_000_003), "version line is missing"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failed_check(broken, damage):
    intact_record = make_record(0, b"fine", True)
    before, corrupt, after = read_salvaged_records(
        intact_record + broken + intact_record, largest=1000
    )
    assert (before.block, after.block) == (b"fine", b"fine")
    assert (corrupt.offset, corrupt.length) == (
        len(intact_record),
        len(broken),
    ) and damage in corrupt.damage


@settings(deadline=None, max_examples=300)
@given(st.lists(st.booleans(), min_size=9, max_size=9), st.integers(20, 900), st.data())
def test_split_reads_match_full_read_for_any_split_size(
    compress_flags, split_size, data
):
    nested_archives = [
        make_record(7, b"inner", False) * 3,
        make_record(8, BLOCKS[5], True) * 2,
    ]
    # The overlapping block holds a WARC header whose content length extends through the next record.
    last_record = make_record(9, b"last", False)
    header = make_record(6, bytes(len(last_record)), False).partition(b"\r\n\r\n")[0]
    overlapping_block = header.replace(b"sha1:", b"none:") + b"\r\n\r\n"
    blocks = [*BLOCKS[:3], *nested_archives, *BLOCKS[3:], overlapping_block]
    archive = (
        b"".join(
            make_record(n, *args) for n, args in enumerate(zip(blocks, compress_flags))
        )
        + last_record
    )
    start = data.draw(st.integers(0, len(archive)))
    end = data.draw(st.integers(start, start + 300))
    corrupted = archive[:start] + bytes(data.draw(st.integers(0, 2000))) + archive[end:]

    file = pa.BufferReader(corrupted)
    max_record_bytes = 1 << 30
    ranges = pairwise([*range(0, len(corrupted), split_size), len(corrupted)])
    offsets = find_split_offsets(
        file,
        max_record_bytes,
        [(b, *probe_range(file, max_record_bytes, a, b)) for a, b in ranges],
    )
    split_entries = [
        entry
        for a, b in pairwise(offsets)
        for entry in recover_records(file, max_record_bytes, a, b)
    ]
    assert len(offsets) > 2 and split_entries == read_salvaged_records(corrupted)


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    blocks = [*BLOCKS, make_record(7, b"inner", False) * 9] * 30
    large_archive = bytearray(
        b"".join(make_record(n, block, n % 2) for n, block in enumerate(blocks))
    )
    large_archive[9000:14_000] = bytes(5000)
    Path(tmp_path, "large.warc").write_bytes(large_archive)
    Path(tmp_path, "small.warc").write_bytes(make_record(0, b"small", True))
    archives_df = warc.list_archives(spark, str(tmp_path))

    split_df = warc.read_archives(archives_df, range_bytes=1000)
    assert sorted(split_df.collect()) == sorted(
        warc.read_archives(archives_df).collect()
    )
    assert warc.get_corrupt_ranges(split_df).count() == 1
    rows_per_task = [
        row["count"]
        for row in split_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < 0.6 * sum(rows_per_task)


def test_reads_archive_compressed_as_single_gzip_member():
    archive = gzip.compress(
        b"".join(make_record(n, block, False) for n, block in enumerate(BLOCKS))
    )
    assert [entry.block for entry in read_salvaged_records(archive)] == BLOCKS


@pytest.mark.parametrize(("compress", "broadcast_rows"), [(True, 100), (False, -1)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, compress, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    nested_record = make_record(0, b"inner", False).decode()
    htmls = (
        ["é" * 500] * 3
        + ["y" * 999] * 2
        + ["\r\n\r\n" + nested_record, *EDGE_CASE_TEXTS]
    )
    urls = [None, "http://a.example/ü b\r\nWARC-Type: x", "http://a.example/?q=%20"] * 5
    rows = [
        *zip(range(len(htmls)), urls, htmls),
        (2, None, htmls[0]),
        (0, None, htmls[0]),
    ]
    pages_df = corpus.with_colliding_columns(
        create_pages_df(spark, rows), "payload", "content"
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "a b"), compress=compress
    )
    entries_df = warc.read_archives(archives_df.union(archives_df))
    assert warc.get_corrupt_ranges(entries_df).count() == 0
    records_df = corpus.with_colliding_columns(warc.get_valid_records(entries_df))
    resolved_rows = collect_sorted(warc.resolve_revisits(records_df), "path")
    corpus.assert_colliding_columns_preserved(resolved_rows)
    actual = [
        (int(r["page_id"]), r["payload"], r["record_type"], r["refers_to"])
        for r in resolved_rows
    ]
    assert sorted(actual) == [
        (n, (html or "").encode(), *(("revisit", "2") if n < 2 else ("response", None)))
        for n, _, html in sorted(rows, key=lambda row: row[0])
    ]
    encoded_url = "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20x"
    assert {row["url"] for row in resolved_rows} == {None, encoded_url, urls[2]}


def test_recovers_records_after_corruption_and_reports_corrupt_ranges(spark, tmp_path):
    rows = [(n, None, f"page {min(n, 8)} " * 200) for n in range(10)]
    date = datetime(2025, 1, 2, tzinfo=UTC)
    warc.write_archives(create_pages_df(spark, rows).coalesce(1), str(tmp_path), date)
    (file,) = tmp_path.iterdir()
    assert (
        gzip.decompress(file.read_bytes()).count(b"WARC-Date: 2025-01-02T00:00:00Z")
        == 10
    )
    intact = read_salvaged_records(file.read_bytes())
    corrupted = bytearray(file.read_bytes()[:-5])
    corrupted[intact[3].offset + 50] ^= 0xFF
    file.write_bytes(corrupted)
    Path(tmp_path, "empty.warc").touch()

    entries_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    corrupt_ranges = sorted(
        row[1:3] for row in warc.get_corrupt_ranges(entries_df).collect()
    )
    assert corrupt_ranges == [
        (intact[3].offset, intact[3].length),
        (intact[9].offset, intact[9].length - 5),
    ]
    records = warc.resolve_revisits(warc.get_valid_records(entries_df)).collect()
    expected = {str(n): html.encode() for n, _, html in rows[:8] if n != 3} | {
        "8": None
    }
    assert {row.page_id: row.payload for row in records} == expected
    with pytest.raises(FileExistsError):
        warc.write_archives(create_pages_df(spark, rows), str(tmp_path))


def test_handles_empty_input_and_null_page_ids(spark, tmp_path):
    assert (
        warc.read_archives(
            warc.write_archives(create_pages_df(spark, []), str(tmp_path))
        ).count()
        == 0
    )
    archives_df = warc.write_archives(
        create_pages_df(spark, [(None, None, "x" * 1000)] * 2), str(tmp_path)
    )
    actual = warc.read_archives(archives_df).collect()
    assert [(row.page_id, row.record_type) for row in actual] == [
        (None, "response")
    ] * 2
