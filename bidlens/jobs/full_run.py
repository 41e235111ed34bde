"""Run extraction, processing and insights in order, each reading the previous stage's output.

Each stage tags its output with a fingerprint of its inputs and settings. A rerun skips any stage
whose published output has a matching fingerprint. The pipeline therefore resumes where it
stopped, and recomputes from the first stage whose inputs or settings have changed.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bidlens.console import Echo
from bidlens.functions.competition import LARGE_GAP_THRESHOLD
from bidlens.jobs.extraction import run_extraction
from bidlens.jobs.processing import run_processing
from bidlens.jobs.reporting import run_insights
from bidlens.portal import DEFAULT_PORTAL, Portal
from bidlens.sources.files import Location
from bidlens.sources.raw_json import read_record_lines
from bidlens.sources.report_json import SavedReport
from bidlens.sources.tables import CRAWL_TABLES
from bidlens.sources.versions import VersionedOutput

STAGES = ("extract", "process", "insights")


@dataclass(frozen=True)
class FullPipeline:
    """Pipeline from the crawl tables in `tables` to a report, with all outputs in `workspace`."""

    spark: SparkSession
    tables: str
    workspace: str
    gap_threshold: float = LARGE_GAP_THRESHOLD
    portal: Portal = DEFAULT_PORTAL
    echo: Echo = print

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages. Raises if a stage's input is missing or partially written."""
        handlers = {
            "extract": self._extract,
            "process": self._process,
            "insights": self._insights,
        }
        for stage in stages:
            handlers[stage]()

    def output(self, name: str) -> VersionedOutput:
        """Return the named output: 'raw', 'processed', 'quarantine' or 'report'."""
        return VersionedOutput(self.spark, f"{self.workspace}/{name}")

    def report(self) -> SavedReport:
        """Return the report from the latest completed run."""
        return SavedReport(self.spark, self.output("report").current().path)

    def _extract(self) -> None:
        raw = self.output("raw")
        inputs = [
            Location(self.spark, f"{self.tables}/{name}.parquet")
            for name in CRAWL_TABLES
        ]
        for table in inputs:
            table.require("crawl table")
        if fingerprint := self._due(
            raw, [(t.address, t.fingerprint()) for t in inputs], self.portal
        ):
            run_extraction(
                self.spark, self.tables, raw.folder, self.portal, fingerprint, self.echo
            )

    def _process(self) -> None:
        raw = self.output("raw").current()
        processed = self.output("processed")
        if fingerprint := self._due(processed, raw.name, self.gap_threshold):
            run_processing(
                read_record_lines(self.spark, raw.path),
                processed.folder,
                self.output("quarantine").folder,
                self.gap_threshold,
                note=fingerprint,
                echo=self.echo,
            )

    def _insights(self) -> None:
        processed = self.output("processed")
        report = self.output("report")
        if fingerprint := self._due(report, processed.current().name):
            run_insights(
                self.spark, processed.folder, report.folder, fingerprint, self.echo
            )

    def _due(self, output: VersionedOutput, *dependencies: object) -> str | None:
        """Return the fingerprint for a new version, or None if the output is up to date."""
        fingerprint = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:12]
        versions = output.versions()
        if versions and versions[-1].note == fingerprint:
            self.echo(f"Up to date: {versions[-1].path}")
            return None
        return fingerprint
