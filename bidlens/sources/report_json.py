"""Read and write the report, stored as three folders of UTF-8 JSON.

    summary/  one indented document: overview with column names, competition, pricing, anomalies
    entries/  one line per entry of every section, repeat winners and categories included
    wins/     one line per bid of a repeat winner

Lists that grow with the data use JSON Lines, so no single task has to materialize them. When read
in file name order, they are sorted by descending bid count and then by name.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.columns import create_literal_df, alias_columns


class SavedReport:
    """Reader and writer for a report stored under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def write_lists(self, entries: DataFrame, wins: DataFrame) -> None:
        """Write the entries and the repeat winners' bids, each using a distributed sort."""
        entries.orderBy("section", F.desc("value"), "name").write.json(
            f"{self.path}/entries"
        )
        wins.orderBy(F.desc("bids"), "winner_name", "bid_id").write.json(
            f"{self.path}/wins"
        )

    def write_summary(
        self, metrics: Mapping[str, dict], columns: Sequence[str]
    ) -> None:
        """Write the fixed-size sections along with the source column names."""
        # JSON cannot represent an infinite gap as a number.
        gaps = {
            k: v if math.isfinite(v) else "Infinity"
            for k, v in metrics["pricing"].items()
        }
        overview = metrics["overview"] | {"columns": list(columns)}
        document = {**metrics, "overview": overview, "pricing": {"l1_l2_gap": gaps}}
        text = json.dumps(document, indent=2, ensure_ascii=False)
        create_literal_df(self._spark, [(text,)], "value string").write.text(
            f"{self.path}/summary"
        )

    def columns(self) -> list[str]:
        """Return the column names of the report's source data."""
        schema = "overview struct<columns array<string>>"
        summary = self._spark.read.json(f"{self.path}/summary", schema, multiLine=True)
        return summary.first().overview.columns

    def entries(self) -> DataFrame:
        """Return (section, name, value) for every entry."""
        schema = "section string, name string, value double"
        return self._spark.read.json(f"{self.path}/entries", schema, mode="FAILFAST")

    def wins(self) -> DataFrame:
        """Return (winner_name, bid_id) for every bid won by a repeat winner."""
        schema = "winner_name string, bid_id string"
        return self._spark.read.json(f"{self.path}/wins", schema, mode="FAILFAST")

    def entries_with_bid_ids(self) -> DataFrame:
        """Return the entries with a sorted `bid_ids` array for each repeat winner.

        All of a winner's IDs are collected into one array. If that is too large, use `wins`.
        """
        bid_ids_by_winner = (
            self.wins()
            .groupBy(*alias_columns(section="'vendors'", name="winner_name"))
            .agg(*alias_columns(bid_ids="sort_array(collect_list(bid_id))"))
        )
        return self.entries().join(bid_ids_by_winner, ["section", "name"], "left")
