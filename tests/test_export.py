"""Tests for the relational export: correct rows, stable keys, atomic loads and integrity checks."""

import pytest

from bidlens.cli import main
from bidlens.jobs.exporting import BidTables, ExportIntegrityError, validate_integrity
from bidlens.sources.tables import SCRAPE_TABLES, read_table
from bidlens.sources.versions import VersionedOutput
from tests.support.metering import measure_rows_read
from tests.support.rows import at, append_rows
from tests.support.stops import SimulatedCrash, stopping_before_marker

EXPORTED_COLUMNS = {
    "current_offers": ("price", "rank_no", "disqualified"),
    "current_listings": ("buyer", "category", "title", "end_day"),
    "current_results": ("winner", "winner_price"),
}


def test_surrogate_keys_are_stable_across_loads_and_crashes(spark, tmp_path):
    export = BidTables(spark, str(tmp_path / "out"))

    def append_and_export(seconds: int, *vendors: str) -> dict:
        rows = [
            dict(bid_id="b", scraped_at=at(seconds), vendor_name=name)
            for name in vendors
        ]
        append_rows(tmp_path, "vendor_evaluations", rows)
        assert (
            main(
                ["export", "--tables", str(tmp_path), "--output", str(tmp_path / "out")]
            )
            == 0
        )
        return {
            row.vendor: row.vendor_key for row in export.tables()["vendors"].collect()
        }

    append_rows(tmp_path, "bid_listings", [])
    append_rows(tmp_path, "bid_results", [])
    assert append_and_export(1, "Mira", "Zen") == {"mira": 1, "zen": 2}
    with stopping_before_marker("out"), pytest.raises(SimulatedCrash):
        append_and_export(2, "Lost")
    assert export.joined().count() == 2
    assert (
        append_and_export(3, "Zen", "Able")
        == append_and_export(3, "Zen")
        == {"mira": 1, "zen": 2, "able": 3}
    )
    assert sorted(row.vendor_key for row in export.joined().collect()) == [2, 3]
    assert len(VersionedOutput(spark, str(tmp_path / "out")).versions()) == 2

    exported = export.tables()
    invalid_vendors_df = (
        exported["vendors"].filter("vendor <> 'able'").replace("zen", "mira")
    )
    with pytest.raises(
        ExportIntegrityError,
        match="vendor_key is missing from vendors; vendors repeats",
    ):
        validate_integrity(exported | {"vendors": invalid_vendors_df})


def test_integrity_check_scans_once_per_unique_and_foreign_key(
    spark, odd_tables, tmp_path
):
    export = BidTables(spark, str(tmp_path / "out"))
    export.load(*(read_table(spark, odd_tables, name) for name in SCRAPE_TABLES))
    exported = export.tables()
    with measure_rows_read(spark) as rows_read:
        validate_integrity(exported)
    max_scans = {"buyers": 2, "vendors": 2, "bids": 3, "offers": 3}
    assert rows_read() <= sum(
        scans * exported[name].count() for name, scans in max_scans.items()
    )

    with pytest.raises(ExportIntegrityError) as exc_info:
        validate_integrity(
            exported | {name: exported[name].limit(0) for name in ("buyers", "vendors")}
        )
    assert str(exc_info.value).split("; ") == [
        "bids.buyer_key is missing from buyers",
        "bids.winner_key is missing from vendors",
        "offers.vendor_key is missing from vendors",
    ]
