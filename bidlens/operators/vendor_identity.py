"""Entity resolution for vendor names that differ by legal form, courtesy prefix or typo."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.names import name_core
from bidlens.operators.current import drop_null_rows
from bidlens.scale.graphs import connected_components
from bidlens.scale.joins import skew_join
from bidlens.scale.staging import ensure_parallelism, stage_table

# In core names shorter than this, a one-character edit is more likely a different firm than a typo.
MIN_TYPO_LENGTH = 8


def merge_legal_forms(results: DataFrame) -> DataFrame:
    """Aggregate wins by core name, with the number of spellings and the spelling with the most wins."""
    main_name_sql = "min(struct(-count AS fewer, winner)).winner"
    return (
        drop_null_rows(results, "winner")
        .groupBy("winner")
        .count()
        .groupBy(*alias_columns(core=name_core("winner")))
        .agg(
            *alias_columns(
                wins="sum(count)",
                spellings="count(*)",
                main_name=main_name_sql,
                main_name_wins="max(count)",
            )
        )
    )


def build_typo_edges(core_names: DataFrame) -> DataFrame:
    """Build edges (a, b) that connect all distinct core names at edit distance 1.

    Each name is expanded into patterns by replacing one character with a wildcard or inserting a
    wildcard that matches nothing. Two names are one edit apart if and only if they share a pattern,
    so linking each to the pattern's minimum name avoids pairwise comparison. A pattern matches
    at most one name per character of the alphabet, which bounds the window partition size.
    """
    patterns = (
        ensure_parallelism(core_names.filter(f"length(core) >= {MIN_TYPO_LENGTH}"))
        .selectExpr("core", "explode(sequence(0, length(core))) AS at")
        .selectExpr(
            "*", "explode(if(at < length(core), array(0, 1), array(0))) AS replaced"
        )
        .selectExpr(
            "core", "at", "overlay(core PLACING '' FROM at + 1 FOR replaced) AS rest"
        )
    )
    min_core = F.min("core").over(Window.partitionBy("rest", "at"))
    return patterns.select(*alias_columns(a=min_core, b="core")).filter("a <> b")


def cluster_vendor_identities(offers: DataFrame, results: DataFrame) -> DataFrame:
    """Map each vendor and winner name to a `firm`, the minimum name in its connected component."""
    all_names = offers.select("vendor").union(
        drop_null_rows(results, "winner").select("winner")
    )
    names = stage_table(all_names.distinct().withColumn("core", name_core("vendor")))
    components = connected_components(
        build_typo_edges(stage_table(names.select("core").distinct()))
    )
    clustered_names = skew_join(
        names, components.selectExpr("node AS core", "component"), ["core"], "left"
    ).withColumn("component", F.coalesce("component", "core"))
    firms = clustered_names.groupBy("component").agg(
        *alias_columns(firm="min(vendor)", firm_names="count(*)")
    )
    return skew_join(clustered_names, firms, ["component"]).select(
        "vendor", "core", "firm", "firm_names"
    )


def find_same_firm_bids(offers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Find bids where `cluster_vendor_identities` resolves multiple bidders to the same firm.

    `single_firm` marks bids that would get the single-bidder flag after entity resolution.
    """
    return (
        skew_join(offers, clusters.select("vendor", "firm"), ["vendor"])
        .groupBy("bid_id", "firm")
        .count()
        .groupBy("bid_id")
        .agg(
            *alias_columns(
                bidders="sum(count)",
                firms="count(*)",
                main_firm="min(struct(-count AS fewer, firm)).firm",
                main_firm_offers="max(count)",
                single_firm="count(*) = 1",
            )
        )
        .filter("firms < bidders")
    )
