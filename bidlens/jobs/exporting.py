"""Export buyers, vendors, bids and offers as relational tables with stable surrogate keys.

All four tables are published as one version, so readers never mix keys from different loads.
"""

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.operators.current import current_listings, current_offers, current_results
from bidlens.scale.joins import skew_join
from bidlens.scale.ordered import with_running_totals
from bidlens.scale.staging import batch_stages, stage_with_metrics
from bidlens.sources.versions import VersionedOutput

SCHEMAS = {
    "buyers": "buyer_key bigint, buyer string",
    "vendors": "vendor_key bigint, vendor string",
    "bids": (
        "bid_id string, buyer_key bigint, category string, title string, end_day date, "
        "winner_key bigint, winner_price double"
    ),
    "offers": "bid_id string, vendor_key bigint, price double, rank_no int, disqualified boolean",
}
_UNIQUE_KEYS = (
    ("buyers", "buyer_key"),
    ("buyers", "buyer"),
    ("vendors", "vendor_key"),
    ("vendors", "vendor"),
    ("bids", "bid_id"),
    ("offers", "bid_id", "vendor_key"),
)
_FOREIGN_KEYS = (
    ("bids", "buyer_key", "buyers", "buyer_key"),
    ("bids", "winner_key", "vendors", "vendor_key"),
    ("offers", "vendor_key", "vendors", "vendor_key"),
    ("offers", "bid_id", "bids", "bid_id"),
)


class ExportIntegrityError(ValueError):
    """Raised when the export violates a unique or foreign key constraint."""


class BidTables:
    """A versioned relational export stored under one directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output = VersionedOutput(spark, output_dir)

    def load(
        self, listings: DataFrame, results: DataFrame, evaluations: DataFrame
    ) -> None:
        """Publish a current snapshot of the scraped bids, replacing the previous one.

        Existing names keep their surrogate keys even when no bid references them, and new names
        get the next keys in sequence. The load is published only if `validate_integrity` passes,
        and is skipped if the data is unchanged since the last load.
        """
        versions = self._output.versions()
        listings = current_listings(listings)
        results = current_results(results)
        with batch_stages():
            offers, offers_checksum = _stage_with_checksum(
                current_offers(evaluations).drop("eval_id")
            )
            bids, bids_checksum = _stage_with_checksum(
                listings.select("bid_id", "buyer", "category", "title", "end_day")
                .join(
                    results.select("bid_id", "winner", "winner_price"), "bid_id", "full"
                )
                .join(offers.select("bid_id").distinct(), "bid_id", "full")
            )
            fingerprint = hashlib.sha256(
                repr((bids_checksum, offers_checksum)).encode()
            ).hexdigest()[:16]
            if not versions or versions[-1].note != fingerprint:
                with self._output.publishing(fingerprint) as path:
                    self._write(
                        path,
                        self._tables(*(v.path for v in versions[-1:])),
                        bids,
                        offers,
                    )
                    validate_integrity(self._tables(path))

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables from the latest load, keyed by name."""
        return self._tables(self._output.current().path)

    def joined(self) -> DataFrame:
        """Denormalize to one row per offer. A bid without offers gets one row with vendor ''."""
        buyers, vendors, bids, offers = self.tables().values()
        bids = skew_join(bids, buyers, ["buyer_key"], "left")
        bids = skew_join(
            bids, vendors.toDF("winner_key", "winner"), ["winner_key"], "left"
        )
        bids_without_offers = bids.select("bid_id").subtract(
            offers.select("bid_id").distinct()
        )
        offer_rows = skew_join(offers, vendors, ["vendor_key"], "left")
        offer_rows = offer_rows.unionByName(
            bids_without_offers, allowMissingColumns=True
        ).fillna("", ["vendor"])
        return skew_join(offer_rows, bids, ["bid_id"]).select(
            *("bid_id", "vendor", "vendor_key", "price", "rank_no", "disqualified"),
            *("buyer", "buyer_key", "category", "title", "end_day"),
            *("winner", "winner_key", "winner_price"),
        )

    def _write(
        self,
        path: str,
        prev_tables: Mapping[str, DataFrame],
        bids: DataFrame,
        offers: DataFrame,
    ) -> None:
        def write_table(name: str, df: DataFrame) -> DataFrame:
            df.select(*prev_tables[name].columns).write.parquet(f"{path}/{name}")
            return self._spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}")

        buyers = write_table(
            "buyers",
            _assign_surrogate_keys(prev_tables["buyers"], bids.select("buyer")),
        )
        vendor_names = offers.select("vendor").union(bids.select("winner"))
        vendors = write_table(
            "vendors", _assign_surrogate_keys(prev_tables["vendors"], vendor_names)
        )
        bids = skew_join(bids, buyers, ["buyer"], "left")
        write_table(
            "bids",
            skew_join(bids, vendors.toDF("winner_key", "winner"), ["winner"], "left"),
        )
        write_table("offers", skew_join(offers, vendors, ["vendor"], "left"))

    def _tables(self, *paths: str) -> dict[str, DataFrame]:
        """Read the tables at a version path, or return empty tables if no path is given."""
        return {
            name: self._spark.read.schema(schema).parquet(
                *(f"{path}/{name}" for path in paths)
            )
            for name, schema in SCHEMAS.items()
        }


def validate_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise `ExportIntegrityError` if any unique or foreign key constraint is violated."""
    violation_dfs = [
        _find_key_violations(tables, table, columns) for table, *columns in _UNIQUE_KEYS
    ]
    if violations := reduce(DataFrame.union, violation_dfs).distinct().collect():
        raise ExportIntegrityError(
            "; ".join(sorted(message for (message,) in violations))
        )


def _find_key_violations(
    tables: Mapping[str, DataFrame], table: str, key_cols: list[str]
) -> DataFrame:
    """Return messages for duplicate keys and orphaned foreign keys, using a single aggregation."""
    foreign_keys = [
        (name, column)
        for name, column, *target in _FOREIGN_KEYS
        if target == [table, *key_cols]
    ]
    keys_df = tables[table].selectExpr(*key_cols, "1 AS own", "0 AS referred_by")
    checks = [f"if(own > 1, '{table} repeats a {' and '.join(key_cols)}', NULL)"]
    for bit, (name, column) in enumerate(foreign_keys):
        keys_df = keys_df.union(
            tables[name].selectExpr(column, "0", f"{1 << bit}").dropna()
        )
        message = f"{name}.{column} is missing from {table}"
        checks.append(
            f"if(own = 0 AND getbit(referred_by, {bit}) = 1, '{message}', NULL)"
        )
    return (
        keys_df.groupBy(*key_cols)
        .agg(*alias_columns(own="sum(own)", referred_by="bit_or(referred_by)"))
        .filter("own <> 1")
        .selectExpr(f"explode(array_compact(array({', '.join(checks)})))")
    )


def _assign_surrogate_keys(dim_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Append new names to a (key, name) dimension, keyed in name order after the maximum key."""
    key_col, name_col = dim_df.columns
    new_df = (
        names_df.toDF(name_col)
        .filter(f"{name_col} <> ''")
        .distinct()
        .join(dim_df, name_col, "left_anti")
    )
    numbered_df = with_running_totals(
        new_df.withColumn("names", F.lit(1)), [], [name_col], ["names"]
    )
    max_key = dim_df.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()
    return dim_df.union(
        numbered_df.select(max_key + F.col("names_before") + 1, name_col)
    )


def _stage_with_checksum(df: DataFrame) -> tuple[DataFrame, dict]:
    """Stage already distinct rows with a count and an order-independent checksum of all values."""
    # xxhash64 skips nulls, so null indicators are needed to detect values shifting between columns.
    hash_args = ", ".join(f"isnull({column}), {column}" for column in df.columns)
    return stage_with_metrics(
        df, rows_in_all="count(*)", digest=f"bit_xor(xxhash64({hash_args}))"
    )
