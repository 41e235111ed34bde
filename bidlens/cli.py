"""Command-line interface: one subcommand per job, plus `query` for predefined queries."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bidlens.console import format_table
from bidlens.functions.competition import LARGE_GAP_THRESHOLD
from bidlens.jobs import exporting, extraction, merging, processing, reporting
from bidlens.jobs.full_run import STAGES, FullPipeline
from bidlens.plans import market
from bidlens.plans.catalog import get_all_queries
from bidlens.portal import DEFAULT_PORTAL, Portal
from bidlens.session import build_session
from bidlens.sources.batch_tables import get_live_versions
from bidlens.sources.files import MissingInputError
from bidlens.sources.raw_json import read_raw_files, read_records
from bidlens.sources.tables import SCRAPE_TABLES, read_table
from bidlens.sources.versions import VersionedOutput, replace_table
from bidlens.streaming import bids, crawl, landing

STREAMING_JOBS = {
    "raw-files": landing.RawFileProcessingJob,
    "evaluations": landing.EvaluationIngestionJob,
    "page-results": crawl.PageResultsJob,
    "crawl-health": crawl.CrawlHealthJob,
    "crawl-sessions": crawl.CrawlSessionsJob,
    "bid-flags": bids.BidFlagsJob,
    "listing-results": bids.ListingResultsJob,
    "repeat-winners": bids.RepeatWinnersJob,
}


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be 1 or more")
    return int(text)


_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the landed Parquet tables"},
    "--input": {"required": True, "help": "file, folder or pattern to read"},
    "--output": {"required": True, "help": "folder that the job keeps its output in"},
    "--quarantine": {"help": "folder for rejected input (default: OUTPUT/quarantine)"},
    "--strict": {
        "action": "store_true",
        "help": "fail if any file or record is rejected",
    },
    "--gap-threshold": {
        "type": float,
        "default": LARGE_GAP_THRESHOLD,
        "help": "flag a second price this fraction above the first (default: %(default)s)",
    },
    "--portal": {
        "nargs": 3,
        "metavar": ("DOMAIN", "BIDS_HOST", "LOGIN_HOST"),
        "default": (),
        "help": f"the crawled portal (default: that of {DEFAULT_PORTAL.domain})",
    },
    "--stage": {"choices": STAGES, "help": "run this stage only"},
    "--batches": {
        "type": _positive_int,
        "default": 1,
        "help": "merge in this many batches",
    },
    "--every": {
        "help": "keep running and look for new files at this interval, like '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files in one batch",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "store the rows as Parquet instead of printing them",
    },
    "--limit": {"type": int, "default": 100, "help": "how many bids to show"},
    "words": {"nargs": "+", "help": "words to look for in titles"},
    "stream": {"choices": STREAMING_JOBS},
    "query": {
        "choices": get_all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}

_Handler = Callable[[SparkSession, argparse.Namespace], None]
_commands: dict[str, tuple[_Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Handler], _Handler]:
    def register(handler: _Handler) -> _Handler:
        _commands[name] = (handler, options)
        return handler

    return register


@_register_command(
    "run", "--tables", "--output", "--stage", "--gap-threshold", "--portal"
)
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, process and report in turn, going on from the last finished stage."""
    pipeline = FullPipeline(
        spark, args.tables, args.output, args.gap_threshold, Portal(*args.portal)
    )
    pipeline.run([args.stage] if args.stage else STAGES)


@_register_command("extract", "--tables", "--output", "--portal")
def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn captured pages into raw JSON records."""
    extraction.run_extraction(spark, args.tables, args.output, Portal(*args.portal))


@_register_command("validate", "--input", "--output", "--strict")
def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check raw JSON against the record schema and save what is rejected."""
    validated_df = processing.run_validation(
        read_records(spark, args.input), args.output, args.strict
    )
    print(
        format_table(
            "Verdicts", validated_df.groupBy("verdict").count().orderBy("verdict")
        )
    )


@_register_command("clean", "--input", "--output", "--quarantine", "--strict")
def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten and clean raw JSON and save it as CSV."""
    records = read_records(spark, args.input)
    processing.run_cleaning(records, args.output, _quarantine_path(args), args.strict)


@_register_command(
    "process", "--input", "--output", "--quarantine", "--gap-threshold", "--strict"
)
def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw JSON, add the red flags and save the processed CSV."""
    records = read_records(spark, args.input)
    processing.run_processing(
        records, args.output, _quarantine_path(args), args.gap_threshold, args.strict
    )


@_register_command("insights", "--input", "--output")
def _insights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the report on a processed CSV and print its digest."""
    reporting.run_insights(spark, args.input, args.output)


@_register_command("merge", "--input", "--output", "--batches", "--gap-threshold")
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly landed raw files into the stored table of processed rows."""
    target_table = merging.ProcessedBids(spark, args.output, args.gap_threshold)
    target_table.catch_up(read_raw_files(spark, args.input), args.batches)


@_register_command("history", "--tables", "--output", "--batches")
def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly landed results into the stored history of each bid's result."""
    results = read_table(spark, args.tables, "bid_results")
    merging.ResultHistory(spark, args.output).catch_up(results, args.batches)


@_register_command("export", "--tables", "--output")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store buyers, vendors, bids and offers as linked tables, keeping the keys given before."""
    source_dfs = (read_table(spark, args.tables, name) for name in SCRAPE_TABLES)
    exporting.BidTables(spark, args.output).load(*source_dfs)


@_register_command("refetch", "--tables", "--output", "--portal")
def _refetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the queue of visits that the crawler still owes."""
    extraction.run_refetch_queue(spark, args.tables, args.output, Portal(*args.portal))


@_register_command(
    "stream",
    "stream",
    "--tables",
    "--output",
    "--every",
    "--files-per-batch",
    "--gap-threshold",
    "--portal",
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, going on from its checkpoint."""
    job = STREAMING_JOBS[args.stream](
        spark,
        args.tables,
        args.output,
        args.files_per_batch,
        args.gap_threshold,
        Portal(*args.portal),
    )
    job.start(args.every).awaitTermination()


@_register_command("search", "words", "--tables", "--limit")
def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search flagged bids by the words in their titles."""
    matches_df = market.search_flagged_bids(spark, args.tables, args.words, args.limit)
    print(format_table("Flagged bids", matches_df))


@_register_command("query", "query", "--tables", "--save")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or store the rows of a ready-made query."""
    result_df = get_all_queries()[args.query](spark, args.tables)
    if args.save:
        replace_table(result_df, args.save)
    else:
        print(format_table(args.query, result_df))


@_register_command("versions", "--output")
def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of an output that are in use, and those that later runs have replaced."""
    versions = VersionedOutput(spark, args.output).versions()
    live_versions = get_live_versions(versions)
    for version in versions:
        print("current " if version in live_versions else "replaced", version.path)


def _quarantine_path(args: argparse.Namespace) -> str:
    return args.quarantine or f"{args.output}/quarantine"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if its input is missing or fails strict validation."""
    parser = argparse.ArgumentParser(
        "bidlens", description="Analytics for public tenders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.handler(build_session(), args)
    except (MissingInputError, processing.InputValidationError) as exc:
        print(f"bidlens: {exc}", file=sys.stderr)
        return 1
    return 0
