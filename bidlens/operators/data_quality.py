"""Data quality checks on the scraped tables: completeness, duplicates and consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.dates import utc_month
from bidlens.functions.names import normalize_name
from bidlens.functions.prices import parse_amount
from bidlens.functions.text import PLACEHOLDERS, fold, strip
from bidlens.scale.joins import skew_join
from bidlens.scale.staging import ensure_parallelism, stage_table


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, blanks, placeholders and cardinality by table, string column and scrape month.

    Identical values are pre-aggregated before the shuffle, so each distinct value is checked once.
    """

    def unpivot_string_columns(source: str, df: DataFrame) -> DataFrame:
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        id_columns = alias_columns(
            source=F.lit(source), scrape_month=utc_month("scraped_at")
        )
        return df.select(*id_columns, *string_columns).unpivot(
            ["source", "scrape_month"], string_columns, "column_name", "value"
        )

    def count_rows_sql(condition: str) -> str:
        return f"sum(if({condition}, count, 0))"

    group_keys = ["source", "column_name", "scrape_month"]
    return (
        reduce(
            DataFrame.union, (unpivot_string_columns(*item) for item in tables.items())
        )
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("plain", F.lower(strip("value")))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                total_rows="sum(count)",
                null_rows=count_rows_sql("value IS NULL"),
                blank_rows=count_rows_sql("plain = ''"),
                placeholder_rows=count_rows_sql(f"plain IN {PLACEHOLDERS}"),
                distinct_values="count(value)",
                max_length="max(length(value))",
            )
        )
    )


def profile_price_formats(
    evaluations: DataFrame, outlier_factor: float = 10.0
) -> DataFrame:
    """Profile parsing quality by price format, masking each run of digits and commas as one 9.

    Any text with digits parses to a number, so a misparsed format is only visible as outliers.
    `off_scale` counts prices more than `outlier_factor` times above or below the geometric mean
    of the other prices in the same scrape, provided there are at least three.
    """
    scrape_keys = ["bid_id", "scraped_at"]
    raw_prices = evaluations.select(*scrape_keys, "eval_id", "vendor_price").distinct()
    format_mask = F.regexp_replace(fold("vendor_price"), r"\p{Nd}[\p{Nd},]*", "9")
    parsed_prices = stage_table(
        raw_prices.select(
            *scrape_keys,
            "vendor_price",
            *alias_columns(
                price_format=format_mask, y=F.log(parse_amount("vendor_price"))
            ),
        )
    )
    scrape_totals = parsed_prices.groupBy(*scrape_keys).agg(
        *alias_columns(others="count(y) - 1", total="sum(y)")
    )
    log_deviation = "if(others >= 3, abs(y - (total - y) / others), NULL)"
    return (
        skew_join(
            parsed_prices.filter("vendor_price IS NOT NULL"), scrape_totals, scrape_keys
        )
        .groupBy("price_format")
        .agg(
            *alias_columns(
                example="min(vendor_price)",
                lines="count(*)",
                unpriced="count_if(y IS NULL)",
                compared=f"count({log_deviation})",
                off_scale=f"count_if({log_deviation} > ln({outlier_factor}D))",
            )
        )
    )


def find_duplicate_offer_groups(evaluations: DataFrame) -> DataFrame:
    """Find duplicate bid-vendor pairs and their cause: 'same_page', 'rescrape' or 'redelivery'."""
    offer_keys = ["bid_id", "vendor_name"]
    normalized_offers = stage_table(
        ensure_parallelism(evaluations).select(
            "bid_id",
            "eval_id",
            "scraped_at",
            "vendor_price",
            *alias_columns(
                spelling="vendor_name", vendor_name=normalize_name("vendor_name")
            ),
        )
    )
    # Distinct counts shuffle each row several times, so filter to duplicate keys first.
    duplicate_keys = normalized_offers.groupBy(*offer_keys).count().filter("count > 1")
    count_aggs = {
        "row_count": "count(*)",
        "evaluations": "count(DISTINCT eval_id)",
        "scrapes": "count(DISTINCT scraped_at)",
        "spellings": "count(DISTINCT spelling)",
    }
    return (
        skew_join(normalized_offers, duplicate_keys, offer_keys)
        .withColumn("price", parse_amount("vendor_price"))
        .groupBy(*offer_keys)
        .agg(
            *alias_columns(
                **count_aggs, prices_differ="(min(price) < max(price)) IS TRUE"
            )
        )
        .selectExpr(
            *offer_keys,
            *count_aggs,
            """CASE WHEN evaluations > scrapes THEN 'same_page'
                    WHEN scrapes > 1 THEN 'rescrape'
                    ELSE 'redelivery' END AS cause""",
            "prices_differ",
        )
    )


def reconcile(
    listings: DataFrame,
    results: DataFrame,
    offers: DataFrame,
    price_tolerance: float = 1.0,
) -> DataFrame:
    """Return the bids whose current listing, result or offers are missing or inconsistent."""
    winners = results.select("bid_id", "winner")
    offer_stats = (
        skew_join(offers, winners, ["bid_id"], "left")
        .groupBy("bid_id")
        .agg(
            *alias_columns(
                offers="count(*)",
                winner_offered="bool_or(vendor = winner)",
                own_price="min(price) FILTER (WHERE vendor = winner)",
            )
        )
    )
    checks = {
        "no_listing": "listed IS NULL",
        "no_result": "result_id IS NULL",
        "no_offers": "offers IS NULL",
        "count_differs": "(num_bidders <> offers) IS TRUE",
        "winner_absent": "winner_offered IS FALSE",
        "price_differs": f"(abs(own_price - winner_price) > {price_tolerance}D) IS TRUE",
    }
    # Use one union and aggregation instead of two full outer joins, which would shuffle twice.
    sources = [
        listings.selectExpr("bid_id", "true AS listed"),
        results.drop("winner"),
        offer_stats,
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    return (
        combined.groupBy("bid_id")
        .agg(
            *alias_columns(
                **{column: f"max({column})" for column in combined.columns[1:]}
            )
        )
        .select("bid_id", *alias_columns(**checks))
        .filter(" OR ".join(checks))
    )
