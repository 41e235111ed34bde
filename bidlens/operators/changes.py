"""Detect changes between consecutive scrapes of a bid."""

from pyspark.sql import DataFrame

from bidlens.functions.columns import alias_columns
from bidlens.operators.current import clean_offer_lines, deduplicate_offers_per_scrape
from bidlens.scale.joins import get_latest_per_key, skew_join
from bidlens.scale.ordered import with_next_streak, with_previous, with_streak_ids
from bidlens.scale.staging import stage_table

RESULT_STATE_COLUMNS = ("winner", "winner_price", "num_bidders")


def detect_offer_changes(evaluations: DataFrame) -> DataFrame:
    """Find offers 'added', 'removed' or changed in 'status' or 'price' since the previous scrape."""
    scrape_keys = ["bid_id", "scraped_at"]
    scrapes = evaluations.select(*scrape_keys).distinct()
    scrape_pairs = with_previous(scrapes, ["bid_id"], ["scraped_at"], "scraped_at")
    # Unpivot each pair of consecutive scrapes into one row for the old and one for the new.
    pair_sides = scrape_pairs.filter("previous IS NOT NULL").selectExpr(
        "bid_id",
        "scraped_at AS later",
        "previous AS previous_at",
        "stack(2, previous, false, scraped_at, true) AS (scraped_at, is_new)",
    )
    pair_sides = stage_table(pair_sides)
    rescraped = skew_join(
        evaluations, pair_sides.select(*scrape_keys).distinct(), scrape_keys
    )
    offer_sql = "max(struct(price, disqualified))"
    return (
        skew_join(
            deduplicate_offers_per_scrape(clean_offer_lines(rescraped)),
            pair_sides,
            scrape_keys,
        )
        .groupBy("bid_id", "later", "vendor", "previous_at")
        .agg(
            *alias_columns(
                old=f"{offer_sql} FILTER (WHERE NOT is_new)",
                new=f"{offer_sql} FILTER (WHERE is_new)",
            )
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "bid_id",
            "later AS scraped_at",
            "vendor",
            "previous_at",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN old.disqualified <> new.disqualified THEN 'status'
                    ELSE 'price' END AS change_kind""",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )


def result_versions(cleaned_results: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bid's winner, price and bidder count.

    Consecutive scrapes with the same values form one version, valid from its first scrape to the
    first scrape of the next version. The current version has a null `valid_to`.
    """
    scrapes = get_latest_per_key(
        cleaned_results, ["bid_id", "scraped_at"], ["result_id"]
    )
    versions = (
        with_streak_ids(scrapes, ["bid_id"], ["scraped_at"], RESULT_STATE_COLUMNS)
        .groupBy("bid_id", "stretch", *RESULT_STATE_COLUMNS)
        .agg(*alias_columns(valid_from="min(scraped_at)", scrapes="count(*)"))
    )
    return with_next_streak(versions, ["bid_id"], "valid_from", "valid_to").selectExpr(
        "bid_id",
        "int(stretch) AS version_no",
        *RESULT_STATE_COLUMNS,
        "valid_from",
        "valid_to",
        "scrapes",
    )
