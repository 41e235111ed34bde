"""CLI tests for the batch jobs: outputs, reruns, missing input and recovery after interruption."""

import csv
import json
import os
from pathlib import Path

import pytest

from bidlens.cli import main
from bidlens.jobs import processing
from bidlens.jobs.full_run import FullPipeline
from bidlens.jobs.merging import ProcessedBids
from bidlens.plans import pages, records
from bidlens.schemas import CLEANED_COLUMNS, PROCESSED_COLUMNS
from bidlens.sources.versions import VersionedOutput, read_stored_table
from tests.support import crawl_rules
from tests.support.rows import assert_same_rows, collect_rows


def make_bid_record(bid_id: str, *prices: str) -> dict:
    return {
        "bid": {"bid_id": bid_id, "category": "पंप"},
        "result": {"winner_name": "Déco Ltd", "winner_price": prices[0]},
        "evaluations": [
            {"vendor_name": f"V{n}", "vendor_price": p} for n, p in enumerate(prices)
        ],
    }


@pytest.fixture
def raw(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    raw_records = [
        make_bid_record("1", "₹100", "₹140"),
        make_bid_record("2", "₹100"),
        {"bid": {"colour": "red"}},
    ]
    (raw_dir / "good.json").write_text(
        json.dumps(raw_records, indent=2, ensure_ascii=False), "utf-8"
    )
    # Simulate a truncated file.
    (raw_dir / "cut.json").write_text('[{"bid": ', "utf-8")
    (raw_dir / "no text.json").touch()
    return raw_dir


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_output_texts(spark, output_dir, pattern: str = "part-*") -> list[str]:
    files = sorted(
        Path(VersionedOutput(spark, output_dir).current().path).glob(pattern)
    )
    return [file.read_text("utf-8") for file in files]


def read_output_csv(spark, output_dir) -> list[dict]:
    return [
        row
        for text in read_output_texts(spark, output_dir)
        for row in csv.DictReader(text.splitlines(True))
    ]


def read_output_jsonl(spark, output_dir, pattern: str = "part-*") -> list[dict]:
    return [
        json.loads(line)
        for line in "".join(read_output_texts(spark, output_dir, pattern)).splitlines()
    ]


def test_clean_writes_csv_and_quarantine_and_prints_counts(
    spark, raw, tmp_path, capsys
):
    assert run("clean", "--input", raw, "--output", tmp_path / "out") == 0
    rows = read_output_csv(spark, tmp_path / "out")
    assert [list(row) for row in rows] == [list(CLEANED_COLUMNS)] * 3
    assert {row["category"] for row in rows} == {"पंप"}
    assert {row["winner_name"] for row in rows} == {"déco limited"}
    rejected = read_output_jsonl(spark, tmp_path / "out" / "quarantine")
    actual = {
        (Path(r["file_path"]).name, r["verdict"], r.get("rejected_text"))
        for r in rejected
    }
    assert actual == {
        ("no%20text.json", "bad_file", None),
        ("cut.json", "bad_file", '[{"bid": '),
        ("good.json", "unknown_field", '{"bid":{"colour":"red"}}'),
    }
    counts = dict(line.split() for line in capsys.readouterr().out.splitlines()[1:])
    assert (counts["records"], counts["rows"], counts["rejected_records"]) == (
        "2",
        "3",
        "1",
    )


def test_rerun_replaces_output_read_by_report(spark, raw, tmp_path, capsys):
    processed_dir = tmp_path / "processed"
    report_dir = tmp_path / "report"
    assert run("process", "--input", raw, "--output", processed_dir) == 0
    assert {
        row["anomaly_large_gap"] for row in read_output_csv(spark, processed_dir)
    } == {"false"}
    assert (
        run(
            "process", "--input", raw, "--output", processed_dir, "--gap-threshold", 0.3
        )
        == 0
    )
    assert run("insights", "--input", processed_dir, "--output", report_dir) == 0

    summary = json.loads(
        "".join(read_output_texts(spark, report_dir, "summary/part-*"))
    )
    overview = {"total_bids": 2, "total_rows": 3, "columns": list(PROCESSED_COLUMNS)}
    assert (summary["overview"], summary["anomalies"]["anomaly_large_gap"]) == (
        overview,
        2,
    )
    assert summary["pricing"]["l1_l2_gap"]["median"] == 40
    assert '"name":"पंप"' in "".join(
        read_output_texts(spark, report_dir, "entries/part-*")
    )
    assert sorted(
        win["bid_id"] for win in read_output_jsonl(spark, report_dir, "wins/part-*")
    ) == ["1", "2"]
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("median_price", "two_or_more", "Large Gap", "déco")
    )

    run("versions", "--output", processed_dir)
    assert capsys.readouterr().out.split()[::2] == ["replaced", "current"]


def test_report_reads_plain_csv_with_missing_columns(spark, tmp_path, capsys):
    csv_path = tmp_path / "export.csv"
    lines = "bid_id,anomaly_large_gap,winner_name\n007,True,a\n7,False,a\nNA,False,\n"
    csv_path.write_text(lines, newline="\r\n")
    assert run("insights", "--input", csv_path, "--output", tmp_path / "report") == 0
    entries = read_output_jsonl(spark, tmp_path / "report", "entries/part-*")
    metrics = {entry["name"]: entry["value"] for entry in entries if entry["value"]}
    assert metrics == {"total_bids": 2, "total_rows": 3, "a": 2, "anomaly_large_gap": 1}
    assert "Skipped price gaps: no column vendor_price" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["validate", "clean", "process", "insights", "merge"]
)
def test_missing_input_fails_with_clear_error(spark, command, tmp_path, capsys):
    assert (
        run(command, "--input", tmp_path / "absent", "--output", tmp_path / "out") == 1
    )
    assert "absent" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_merge_upserts_late_arriving_json_files(spark, raw, tmp_path):
    assert run("merge", "--input", raw, "--output", tmp_path / "out") == 0
    (raw / "again.json").write_text(json.dumps([make_bid_record("1", "₹90")]))
    assert run("merge", "--input", raw / "*.json", "--output", tmp_path / "out") == 0
    rows = ProcessedBids(spark, str(tmp_path / "out")).read().collect()
    assert sorted((row.bid_id, row.vendor_price) for row in rows) == [
        ("1", 90),
        ("2", 100),
    ]


def test_merge_handles_rewritten_and_backdated_files_without_data_loss(
    spark, raw, tmp_path
):
    assert run("merge", "--input", raw, "--output", tmp_path / "out") == 0
    (raw / "good.json").write_text(
        json.dumps([make_bid_record("2", "₹70"), {"bid": {"size": "big"}}])
    )
    (raw / "backfill.json").write_text(
        json.dumps([make_bid_record("1", "₹5"), make_bid_record("3", "₹30")])
    )
    os.utime(raw / "backfill.json", (1e9, 1e9))
    for _ in range(2):
        assert run("merge", "--input", raw, "--output", tmp_path / "out") == 0
    table = ProcessedBids(spark, str(tmp_path / "out"))
    prices = sorted((row.bid_id, row.vendor_price) for row in table.read().collect())
    assert prices == [("1", 100), ("1", 140), ("2", 70), ("3", 30)]
    rejected = sorted(row.unknown_fields for row in table.log.read().collect())
    assert rejected == [[], [], ["bid.colour"], ["bid.size"]]


def test_saved_rankings_are_sorted_by_bid_count_descending(
    spark, sample_tables, tmp_path, scattered
):
    ranked = collect_rows(records.report_rankings(spark, sample_tables, str(tmp_path)))
    ranked.sort(key=lambda row: (row["section"], row["place"], row["bid_id"]))
    entries = read_output_jsonl(spark, tmp_path, "entries/part-*")
    sections = ("vendors", "categories")
    actual = [
        (entry["section"], entry["name"])
        for entry in entries
        if entry["section"] in sections
    ]
    assert actual == list(
        dict.fromkeys((row["section"], row["name"]) for row in ranked)
    )
    wins = [
        (w["winner_name"], w["bid_id"])
        for w in read_output_jsonl(spark, tmp_path, "wins/part-*")
    ]
    assert wins == [
        (row["name"], row["bid_id"]) for row in ranked if row["section"] == "vendors"
    ]
    assert len(read_output_texts(spark, tmp_path, "wins/part-*")) > 1


def test_report_counts_and_labels_custom_anomaly_flags(spark, tmp_path, capsys):
    header = [
        "anomaly_late_anomaly_award",
        "Anomaly_x",
        "anomaly_count",
        "anomaly_v1.2",
        "bid_id",
    ]
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        ",".join(header) + "\nTrue,true,1,,a\ntrue,true,1,false,a\n,true,0,odd,b\n"
    )
    assert run("insights", "--input", csv_path, "--output", tmp_path / "report") == 0
    summary = json.loads(
        "".join(read_output_texts(spark, tmp_path / "report", "summary/part-*"))
    )
    assert summary["overview"]["columns"] == header
    assert summary["anomalies"] == {"anomaly_late_anomaly_award": 2, "anomaly_v1.2": 0}
    assert "Late Award" in capsys.readouterr().out


def test_strict_mode_fails_after_writing_quarantine(spark, raw, tmp_path):
    assert (
        run("validate", "--input", raw, "--output", tmp_path / "out", "--strict") == 1
    )
    assert len(read_output_jsonl(spark, tmp_path / "out")) == 3
    (tmp_path / "fine.json").write_text("[{}]")
    assert (
        run(
            "validate",
            "--input",
            tmp_path / "fine.json",
            "--output",
            tmp_path,
            "--strict",
        )
        == 0
    )


def test_interrupted_pipeline_resumes_from_last_completed_stage(
    spark, odd_tables, tmp_path, monkeypatch, capsys
):
    def write_partial_and_fail(df, path):
        df.limit(1).write.csv(path)
        raise InterruptedError

    args = ("run", "--tables", odd_tables, "--output", tmp_path / "stopped")
    assert run(*args, "--stage", "process") == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(processing, "write_csv", write_partial_and_fail)
        run(*args)
    assert run(*args, "--stage", "insights") == 1
    capsys.readouterr()
    assert run(*args) == 0
    assert capsys.readouterr().out.count("Up to date") == 1
    assert run(*args) == 0
    assert capsys.readouterr().out.count("Up to date") == 3

    resumed = FullPipeline(spark, odd_tables, str(tmp_path / "stopped"))
    uninterrupted = FullPipeline(spark, odd_tables, str(tmp_path / "unbroken"))
    uninterrupted.run()
    expected = collect_rows(uninterrupted.report().entries_with_bid_ids())
    assert_same_rows(resumed.report().entries_with_bid_ids(), expected)
    extracted = read_output_jsonl(spark, resumed.output("raw").folder)
    assert_same_rows(extracted, crawl_rules.extract_bid_records(odd_tables))


def test_search_accepts_terms_and_limit_from_cli(spark, odd_tables, capsys):
    assert run("search", "COPPER", "annexe", "--tables", odd_tables, "--limit", 2) == 0
    hits = capsys.readouterr().out.splitlines()[2:]
    assert len(hits) == 2 and all("for the annexe" in hit for hit in hits)


def test_refetch_replaces_previous_queue(spark, odd_tables, empty_tables, tmp_path):
    assert pages.refetch_queue(spark, odd_tables, str(tmp_path)).count() > 0
    assert run("refetch", "--tables", empty_tables, "--output", tmp_path) == 0
    assert read_stored_table(spark, str(tmp_path)).count() == 0
