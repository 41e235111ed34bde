"""Streaming jobs for scraped listings, results and evaluations, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import MIN_REPEAT_WINS
from bidlens.operators import current
from bidlens.operators.follow_ups import results_after_listings, build_scrape_events
from bidlens.scale.joins import get_latest_per_key
from bidlens.scale.staging import stage_table
from bidlens.sources.batch_tables import AppendTable, KeyedTable, refresh_affected_keys
from bidlens.streaming.base import StreamJob


class BidFlagsJob(StreamJob):
    """Maintains each bid's red flags, clearing those that later rows invalidate.

    The number of offers per bid is unbounded, so they may not fit in one state store value.
    They are appended to a log, from which flags are recomputed for the bids in each batch.
    """

    _LOG = (
        "bid_id string, scraped_at timestamp, result_id bigint, winner_price double, "
        "eval_id bigint, vendor string, price double"
    )

    @property
    def table(self) -> KeyedTable:
        flags_ddl = ", ".join(f"{flag} boolean" for flag in current.RED_FLAGS)
        schema = f"bid_id string, bidders bigint, lowest_price double, winner_price double, {flags_ddl}"
        return KeyedTable(self.spark, f"{self.folder}/flags", ["bid_id"], schema)

    def updates(self) -> DataFrame:
        results = current.clean_results(self.follow("bid_results"))
        offer_lines = current.clean_offer_lines(self.follow("vendor_evaluations"))
        return results.drop("winner", "num_bidders").unionByName(
            offer_lines.drop("rank_no", "disqualified"), allowMissingColumns=True
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        log = AppendTable(self.spark, f"{self.folder}/scrapes", ["bid_id"], self._LOG)
        refresh_affected_keys(log, self.table, batch_id, batch_df, self._judge)

    def _judge(self, log_df: DataFrame) -> DataFrame:
        offer_lines = current.drop_null_rows(log_df, "eval_id")
        # One row per bid: its latest result, falling back to an offer line with null winner_price.
        bids = get_latest_per_key(
            log_df.withColumn("is_result", F.isnotnull("result_id")),
            ["bid_id"],
            ["is_result", "scraped_at", "result_id"],
        )
        offers = current.deduplicate_offers_per_scrape(
            current.filter_latest_scrapes(offer_lines, offer_lines)
        )
        return bids.join(current.aggregate_bid_prices(offers), "bid_id", "left").select(
            "bid_id",
            *alias_columns(bidders="coalesce(bidders, 0)", lowest_price="l1"),
            "winner_price",
            *current.build_red_flag_columns(self.gap_threshold),
        )


class ListingResultsJob(StreamJob):
    """Matches each scraped listing to the results scraped within the following hour.

    A stream-stream outer join requires a watermark and would drop late rows, so both streams
    are appended to a log, from which matches are recomputed for the bids in each batch.
    """

    @property
    def table(self) -> KeyedTable:
        schema = (
            "listing_id bigint, bid_id string, results bigint, first_result_id bigint, "
            "wait_seconds bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/matches", ["bid_id"], schema)

    def updates(self) -> DataFrame:
        return build_scrape_events(
            self.follow("bid_listings"), self.follow("bid_results")
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        schema = "bid_id string, scraped_at timestamp, is_result boolean, id bigint"
        log = AppendTable(self.spark, f"{self.folder}/scrapes", ["bid_id"], schema)
        refresh_affected_keys(
            log, self.table, batch_id, batch_df, results_after_listings
        )


class RepeatWinnersJob(StreamJob):
    """Maintains the repeat winners table, retracting a win when a re-scrape changes the winner.

    The state store holds each bid's latest result. Bids whose IDs differ only in their last three
    characters form a block, and each winner's totals are pre-aggregated per block. Each batch
    recomputes its affected blocks, then sums block totals for its bids' previous and new winners.
    """

    _TOTALS = (
        "winner string, win_count bigint, won_value double, last_scraped_at timestamp"
    )

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/winners", ["winner"], self._TOTALS
        )

    def updates(self) -> DataFrame:
        latest_result = F.max(
            F.struct("scraped_at", "result_id", "winner", "winner_price")
        )
        return (
            current.clean_results(self.follow("bid_results"))
            .groupBy("bid_id")
            .agg(latest_result.alias("newest"))
            .select("bid_id", "newest.*")
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        block_schema = f"{self._TOTALS}, block string"
        wins = KeyedTable(
            self.spark,
            f"{self.folder}/wins",
            ["block", "bid_id"],
            f"{block_schema}, bid_id string",
        )
        blocks = KeyedTable(
            self.spark, f"{self.folder}/blocks", ["winner", "block"], block_schema
        )
        totals_cols = alias_columns(
            block="left(bid_id, length(bid_id) - 3)",
            win_count="1L",
            won_value="coalesce(winner_price, 0)",
            last_scraped_at="scraped_at",
        )
        updated_wins = stage_table(batch_df.select("bid_id", "winner", *totals_cols))
        wins.replace(batch_id, updated_wins)

        previous_wins = stage_table(
            wins.rows_for(updated_wins.select("block"), before=batch_id)
        )
        replaced_wins, unchanged_wins = (
            previous_wins.join(updated_wins, "bid_id", how) for how in ("semi", "anti")
        )
        winner_blocks = replaced_wins.unionByName(updated_wins).select(
            "winner", "block"
        )
        affected_keys = stage_table(winner_blocks.dropna().distinct())
        affected_wins = unchanged_wins.unionByName(updated_wins).join(
            affected_keys, affected_keys.columns, "semi"
        )
        blocks.replace(
            batch_id,
            _aggregate_win_totals(affected_wins, "winner", "block"),
            removed=affected_keys,
        )

        winners = affected_keys.select("winner").distinct()
        repeat_winners = _aggregate_win_totals(
            blocks.rows_for(winners), "winner"
        ).filter(f"win_count >= {MIN_REPEAT_WINS}")
        self.table.replace(batch_id, repeat_winners, removed=winners)


def _aggregate_win_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *alias_columns(
            win_count="sum(win_count)",
            won_value="sum(won_value)",
            last_scraped_at="max(last_scraped_at)",
        )
    )
