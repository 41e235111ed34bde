"""Detect repeat tenders from the same buyer: split purchases and retendered bids."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.operators.current import drop_null_rows
from bidlens.scale.joins import get_first_per_key, skew_join
from bidlens.scale.staging import stage_with_surrogate_key, stage_table

# Target tile size. Earlier titles indexed under one word are tiled to spread comparisons across tasks.
TITLES_PER_TILE = 256
# Each later title is replicated to every tile, so cap the tile count and let tiles grow instead.
MAX_TILES = 8

_CANDIDATE_STRUCT = "struct(first, day, size, ranked)"


def find_split_purchases(
    listings: DataFrame, max_gap_days: int = 7, min_bids: int = 3
) -> DataFrame:
    """Find bursts of closely spaced bids with the same buyer and title.

    Bids are pre-aggregated by day, so each window partition has one row per calendar day.
    """
    item_keys = ["buyer", "title"]
    day_window = Window.partitionBy(*item_keys).orderBy("start_day")
    daily_totals = listings.groupBy(*item_keys, "start_day").agg(
        *alias_columns(
            first="min(bid_id)",
            bids="count(*)",
            total="sum(bid_value)",
            most="max(bid_value)",
        )
    )
    burst_aggs = {
        "bids": "sum(bids)",
        "first_day": "min(start_day)",
        "last_day": "max(start_day)",
        "total_value": "sum(total)",
        "max_value": "max(most)",
    }
    return (
        drop_null_rows(daily_totals, *item_keys, "start_day")
        .withColumn(
            "pause", F.datediff("start_day", F.lag("start_day").over(day_window))
        )
        .withColumn(
            "burst", F.expr(f"count_if(pause > {max_gap_days})").over(day_window)
        )
        .groupBy(*item_keys, "burst")
        .agg(*alias_columns(first_bid_id="min_by(first, start_day)", **burst_aggs))
        .filter(f"bids >= {min_bids}")
        .select("first_bid_id", *item_keys, *burst_aggs)
    )


def retendered_bids(
    listings: DataFrame,
    min_similarity: Fraction = Fraction(3, 4),
    min_days: int = 14,
    max_days: int = 120,
) -> DataFrame:
    """Return each retendered bid with one earlier, similarly titled bid from the same buyer.

    The earlier bid must have opened `min_days` to `max_days` before. Titles are compared by the
    Jaccard similarity of their distinct words. Frequently recurring titles are matched by a lookup
    with no pairwise comparison. Only the rest go through an exact similarity join, which avoids
    false negatives while keeping the cost well below quadratic.
    """
    title_day_keys = ["buyer", "words", "day"]
    bids = _compact_bids(listings)
    titles = stage_with_surrogate_key(
        bids.groupBy(*title_day_keys).agg(*alias_columns(first="min(bid_id)")), "title"
    )
    candidate_titles = stage_table(
        _rank_words_by_rarity(titles, matches_itself=min_days <= 0)
        .filter(f"unshared <= {_scaled_word_count_sql(1 - min_similarity)}")
        .join(titles.drop("words"), "title")
    )
    search = _TitleSimilaritySearch(
        candidate_titles, min_similarity, min_days, max_days
    )

    lookup_matches = stage_table(search.by_common_words())
    join_matches = search.by_rare_words(
        candidate_titles.join(lookup_matches, "title", "left_anti")
    )
    best_matches = get_first_per_key(
        lookup_matches.unionByName(join_matches),
        ["title"],
        [F.desc("similarity"), "days_between", "earlier"],
    ).withColumn("words", F.expr(_word_set_sql("ranked")))
    return skew_join(bids, best_matches, title_day_keys).selectExpr(
        "bid_id", "earlier AS earlier_bid_id", "similarity", "days_between"
    )


def _compact_bids(listings: DataFrame) -> DataFrame:
    """Encode each bid's buyer as a surrogate key and its title words as a string instead of an array."""
    bids = stage_table(
        listings.selectExpr(
            "bid_id",
            "buyer",
            f"{_word_set_sql('title')} AS words",
            "unix_date(start_day) AS day",
        )
    ).dropna()
    buyers = stage_with_surrogate_key(bids.select("buyer").distinct(), "number")
    return stage_table(
        skew_join(bids, buyers, ["buyer"]).selectExpr(
            "bid_id", "number AS buyer", "words", "day"
        )
    )


def _rank_words_by_rarity(titles: DataFrame, matches_itself: bool) -> DataFrame:
    """Sort each title's words by ascending frequency among the buyer's titles.

    `ranked` holds the sorted words and `size` their count. `unshared` counts the leading words
    that appear in no candidate match.
    """
    title_words = titles.selectExpr(
        "title", "buyer", "explode(split(words, ' ')) AS word"
    )
    word_counts = title_words.groupBy("buyer", "word").count()
    shared_words = word_counts if matches_itself else word_counts.filter("count > 1")
    return (
        skew_join(title_words, shared_words, ["buyer", "word"], "left")
        .repartition("title")
        .groupBy("title")
        .agg(
            *alias_columns(
                ranked="array_join(sort_array(collect_list(struct(count, word))).word, ' ')",
                size="int(count(*))",
                unshared="count_if(count IS NULL)",
            )
        )
    )


@dataclass(frozen=True)
class _TitleSimilaritySearch:
    """Two strategies for finding an earlier title that meets the similarity threshold t."""

    titles: DataFrame
    threshold: Fraction
    min_days: int
    max_days: int

    def by_common_words(self) -> DataFrame:
        """Match titles that differ only in their rarest words, such as a lot number.

        Two titles meet the threshold if each differs in at most (1 - t) / (1 + t) of its words.
        Each window partition has one row per calendar day.
        """
        max_dropped_words = _scaled_word_count_sql(
            (1 - self.threshold) / (1 + self.threshold)
        )
        stem_day_keys = ["buyer", "stem", "day"]
        stem = F.expr(f"substring_index(ranked, ' ', {max_dropped_words} - size)")
        stems = self.titles.withColumn("stem", stem)
        lookback_window = (
            Window.partitionBy("buyer", "stem")
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, -self.min_days)
        )
        latest_candidates = get_first_per_key(stems, stem_day_keys, ["first"]).select(
            *stem_day_keys,
            F.last(F.expr(_CANDIDATE_STRUCT)).over(lookback_window).alias("other"),
        )
        return self._verified(
            skew_join(stems, drop_null_rows(latest_candidates, "other"), stem_day_keys)
        )

    def by_rare_words(self, unmatched: DataFrame) -> DataFrame:
        """Match titles using prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008).

        The rarest word shared by two similar titles is among the first (1 - t) n + 1 words of each,
        and their overlap cannot exceed the shorter suffix starting at that word. Earlier titles
        are blocked by length and word position, so whole blocks are pruned by this bound and by
        date range before any of their titles are joined.
        """
        period_days = self.max_days - self.min_days + 1
        bucket_keys = ["buyer", "word", "period"]
        block_keys = [*bucket_keys, "other_size", "other_at"]
        inverted_index = self._rare_words(self.titles).selectExpr(
            "buyer",
            "word",
            f"floor(day / {period_days}) AS period",
            "size AS other_size",
            "at AS other_at",
            f"{_CANDIDATE_STRUCT} AS other",
        )
        block_aggs = alias_columns(
            tiles=f"least(ceil(count(*) / {TITLES_PER_TILE}), {MAX_TILES})",
            first_day="min(other.day)",
            last_day="max(other.day)",
        )
        blocks = stage_with_surrogate_key(
            inverted_index.groupBy(*block_keys).agg(*block_aggs), "block"
        )
        period_bounds = (
            f"floor((day - {days}) / {period_days})"
            for days in (self.max_days, self.min_days)
        )
        probes = self._rare_words(unmatched).withColumn(
            "period", F.expr(f"explode(sequence({', '.join(period_bounds)}))")
        )
        replicated_probes = (
            skew_join(probes, blocks, bucket_keys)
            .filter(
                f"day - first_day >= {self.min_days} AND day - last_day <= {self.max_days}"
            )
            .filter(
                self._enough("least(size - at, other_size - other_at)", "other_size")
            )
            .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        )
        tiled_index = skew_join(inverted_index, blocks, block_keys).selectExpr(
            "block", "other", "pmod(xxhash64(other.first), tiles) AS tile"
        )
        return self._verified(
            skew_join(replicated_probes, tiled_index, ["block", "tile"])
        )

    def _rare_words(self, titles: DataFrame) -> DataFrame:
        """Emit each `word` that could be a match's rarest shared word, with its position in `at`."""
        prefix = f"slice(split(ranked, ' '), 1, {_scaled_word_count_sql(1 - self.threshold)} + 1)"
        return titles.selectExpr("*", f"posexplode({prefix}) AS (at, word)").filter(
            "at >= unshared"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        overlap = "size(array_intersect(split(ranked, ' '), split(other.ranked, ' ')))"
        in_date_range = f"day - other.day BETWEEN {self.min_days} AND {self.max_days}"
        return candidates.filter(
            f"{in_date_range} AND {self._enough(overlap, 'other.size')}"
        ).selectExpr(
            "title",
            "buyer",
            "ranked",
            "day",
            "other.first AS earlier",
            f"{overlap} / (size + other.size - {overlap}) AS similarity",
            "day - other.day AS days_between",
        )

    def _enough(self, overlap: str, other_size: str) -> str:
        """Build a SQL predicate that checks `overlap` against the threshold using integer arithmetic."""
        numerator, denominator = (
            self.threshold / (1 + self.threshold)
        ).as_integer_ratio()
        return f"{denominator}L * {overlap} >= {numerator}L * (size + {other_size})"


def _word_set_sql(column: str) -> str:
    return f"array_join(sort_array(array_distinct(split({column}, ' '))), ' ')"


def _scaled_word_count_sql(ratio: Fraction) -> str:
    return f"int(size * {ratio.numerator}L DIV {ratio.denominator})"
