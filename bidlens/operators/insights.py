"""Report on processed rows: competition, price gaps, repeat winners, categories and anomalies.

Nulls are not counted as bids, vendors, winners or categories. A section whose input columns are
missing returns zeros or an empty result.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import create_literal_df, alias_columns, quoted
from bidlens.functions.competition import (
    MULTI_BIDDER_THRESHOLD,
    MIN_REPEAT_WINS,
    competition_band,
    flag_label,
    relative_gap,
    round_hundredths,
)
from bidlens.functions.prices import positive
from bidlens.operators.partial import add_missing_columns
from bidlens.scale.joins import skew_join, get_top_n_per_key
from bidlens.scale.order_statistics import get_lowest_prices, compute_global_median
from bidlens.scale.ordered import with_running_totals
from bidlens.scale.staging import stage_with_metrics
from bidlens.schemas import ANOMALY_FLAGS

# Maximum number of entries per section in the digest.
DIGEST_LINE_LIMITS = {"vendors": 5, "categories": 10}
# Sections with a fixed number of metrics, and the subset used by the digest.
METRIC_SECTIONS = ("overview", "competition", "pricing", "anomalies")
DIGEST_METRIC_SECTIONS = ("competition", "anomalies")

_WIN_CONDITION = "section = 'vendors' AND bid_id IS NOT NULL"


def get_flag_columns(columns: Iterable[str]) -> list[str]:
    """Return the anomaly flag columns, including user-defined ones, in input order."""
    return [
        name
        for name in columns
        if name.startswith("anomaly_") and name != "anomaly_count"
    ]


class Report:
    """Report sections computed from a single scan of `rows`.

    The scan stages each bid's distinct vendors, prices, winners and categories. A multi-bidder
    bid has a vendor count above `more_than`, and a repeat winner has `at_least` wins or more.
    """

    def __init__(
        self,
        rows: DataFrame,
        more_than: int = MULTI_BIDDER_THRESHOLD,
        at_least: int = MIN_REPEAT_WINS,
    ):
        self._more_than = more_than
        self._at_least = at_least
        self._has_bid_ids = "bid_id" in rows.columns
        self._flags = get_flag_columns(rows.columns)
        indicator_columns = [
            name for name in rows.columns if name in (*self._flags, "is_duplicate")
        ]
        count_aggs = {"count": "count(*)"} | {
            f"mark_{i}": f"count_if(try_cast({quoted(name)} AS boolean))"
            for i, name in enumerate(indicator_columns)
        }
        stack_expr = """stack(4, 'bidders', vendor_name, NULL, 'prices', NULL, _price,
                   'vendors', winner_name, NULL, 'categories', category, NULL)"""
        self._facts, totals = stage_with_metrics(
            add_missing_columns(rows)
            .withColumn("_price", positive("vendor_price"))
            .selectExpr(
                "bid_id",
                *map(quoted, indicator_columns),
                f"{stack_expr} AS (section, name, price)",
            )
            .groupBy("section", "bid_id", "name", "price")
            .agg(*alias_columns(**count_aggs)),
            **{
                name: f"coalesce(sum(if(section = 'bidders', {name}, 0)), 0)"
                for name in count_aggs
            },
        )
        self._rows, *indicator_counts = totals.values()
        self._marked = dict(zip(indicator_columns, indicator_counts))

    def overview(self) -> dict[str, int]:
        """Return the distinct bid count and total row count."""
        return {"total_bids": self._per_bid[1]["bids"], "total_rows": self._rows}

    def competition(self) -> dict[str, float]:
        """Return the percentage of bids above the multi-bidder threshold."""
        return {
            "multi_bidder_percentage": round_hundredths(self._per_bid[1]["contested"])
        }

    def pricing(self) -> dict[str, float]:
        """Summarize the percentage gap between each bid's two lowest distinct positive prices."""
        gaps, metrics = self._per_bid
        metrics = metrics | {
            "median": compute_global_median(gaps, "gap_pct", metrics["gaps"])
        }
        return {
            name: round_hundredths(metrics[name])
            for name in ("average", "median", "min", "max")
        }

    def anomalies(self) -> dict[str, int]:
        """Return the number of flagged rows for each column from `get_flag_columns`."""
        return {flag: self._marked[flag] for flag in self._flags}

    def figures(self, sections: Sequence[str] = METRIC_SECTIONS) -> dict[str, dict]:
        """Return the requested metric sections, keyed by section name."""
        return {section: getattr(self, section)() for section in sections}

    def lists(self) -> DataFrame:
        """Return (section, name, value) rows for 'vendors' (repeat winners) and 'categories'.

        `value` is the bid count. Within a category, all rows with a null bid ID count as one bid.
        """
        category_filter = F.lit(self._has_bid_ids) & (F.col("section") == "categories")
        return (
            self._facts.filter(F.expr(_WIN_CONDITION) | category_filter)
            .filter("name IS NOT NULL")
            .groupBy("section", "name")
            .agg(*alias_columns(value="double(count(*))"))
            .filter(f"section <> 'vendors' OR value >= {self._at_least}")
        )

    def repeat_wins(self) -> DataFrame:
        """Return (winner_name, bid_id, bids) per win of a repeat winner; `bids` is their total."""
        winners = self.lists().filter("section = 'vendors'").drop("section")
        return skew_join(
            self._facts.filter(_WIN_CONDITION), winners, ["name"]
        ).selectExpr("name AS winner_name", "bid_id", "bigint(value) AS bids")

    def entries(self, metrics: dict[str, dict]) -> DataFrame:
        """Return (section, name, value) rows for `metrics`, repeat winners and categories."""
        metric_rows = [
            (section, name, float(value))
            for section in metrics
            for name, value in metrics[section].items()
        ]
        list_entries = self.lists()
        return create_literal_df(
            list_entries.sparkSession, metric_rows, list_entries.schema
        ).union(list_entries)

    def headline(self) -> DataFrame:
        """Return the main counts and percentages as a single-row DataFrame."""
        counts = {
            "total_rows": self._rows,
            "total_bids": self.overview()["total_bids"],
            "duplicate_rows": self._marked.get("is_duplicate", 0),
            **{
                f"{flag.removeprefix('anomaly_')}_rows": n
                for flag, n in self.anomalies().items()
            },
        }
        percentages = self.competition() | {
            "gap_average": round_hundredths(self._per_bid[1]["average"])
        }
        return self.lists().agg(
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ),
            *(F.lit(pct).alias(name) for name, pct in percentages.items()),
            *alias_columns(
                repeat_winners="count_if(section = 'vendors')",
                categories="count_if(section = 'categories')",
            ),
        )

    @cached_property
    def _per_bid(self) -> tuple[DataFrame, dict]:
        """The vendor count and price gap per bid, plus aggregate metrics across all bids."""
        facts = self._facts.filter("bid_id IS NOT NULL")
        vendor_counts = (
            facts.filter("section = 'bidders'")
            .groupBy("bid_id")
            .agg(*alias_columns(n="count(name)"))
        )
        lowest_prices = get_lowest_prices(facts.filter("price IS NOT NULL"), ["bid_id"])
        gap_pct = (relative_gap("l1", "l2") * 100).alias("gap_pct")
        return stage_with_metrics(
            vendor_counts.join(lowest_prices, "bid_id", "left").select("n", gap_pct),
            bids="count(*)",
            contested=f"try_divide(count_if(n > {self._more_than}), count(*)) * 100",
            gaps="count(gap_pct)",
            average="avg(gap_pct)",
            min="min(gap_pct)",
            max="max(gap_pct)",
        )


def digest(entries: DataFrame, flags: Sequence[str] = ANOMALY_FLAGS) -> DataFrame:
    """Summarize a report as its competition band, top winners and categories, and flag counts.

    A section that exceeds its line limit ends with a 'more' line counting the omitted entries.
    """

    def select_digest_lines(df: DataFrame, line_no, label, value="value") -> DataFrame:
        projected = df.select(
            "section", *alias_columns(line_no=line_no, label=label, value=value)
        )
        return projected.selectExpr("section", "int(line_no)", "label", "double(value)")

    line_limits = F.create_map(
        *(F.lit(item) for pair in DIGEST_LINE_LIMITS.items() for item in pair)
    )
    list_entries = entries.withColumn(
        "room", F.try_element_at(line_limits, "section")
    ).filter("room > 0")
    top_entries = get_top_n_per_key(
        list_entries,
        ["section"],
        [F.desc("value"), "name"],
        max(DIGEST_LINE_LIMITS.values()),
    )
    section_counts = list_entries.groupBy("section", "room").count()
    anomalies = get_flag_counts(entries, flags).withColumn(
        "section", F.lit("anomalies")
    )
    return reduce(
        DataFrame.union,
        [
            select_digest_lines(
                entries.filter("section = 'competition'"),
                "1",
                competition_band(F.col("value")),
            ),
            select_digest_lines(top_entries.filter("place <= room"), "place", "name"),
            select_digest_lines(
                section_counts.filter("count > room"),
                "room + 1",
                "'more'",
                "count - room",
            ),
            select_digest_lines(anomalies, "place", "label", "row_count"),
        ],
    )


def get_flag_counts(entries: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return each anomaly flag's row count, position in `flags` and display label."""
    position = F.array_position(
        F.lit(list(flags)).cast("array<string>"), F.col("name")
    ).cast("int")
    return entries.filter("section = 'anomalies'").select(
        *alias_columns(
            flag="name",
            place=position,
            label=flag_label("name"),
            row_count="bigint(value)",
        )
    )


def build_rankings(entries: DataFrame, wins: DataFrame) -> DataFrame:
    """Rank repeat winners and categories by bid count, with one row per win for each winner."""
    list_entries = entries.filter(F.col("section").isin(*DIGEST_LINE_LIMITS))
    ranked = with_running_totals(
        list_entries.selectExpr("*", "-value AS most_first", "1 AS entries"),
        ["section"],
        ["most_first", "name"],
        ["entries"],
    ).selectExpr(
        "section", "entries_before + 1 AS place", "name", "bigint(value) AS bids"
    )
    detail_rows = wins.selectExpr(
        "'vendors' AS section", "winner_name AS name", "bid_id"
    ).union(
        list_entries.filter("section = 'categories'").selectExpr(
            "section", "name", "''"
        )
    )
    return skew_join(detail_rows, ranked, ["section", "name"]).select(
        *ranked.columns, "bid_id"
    )
