"""Near-duplicate text clustering with BagMinHash, LSH banding and exact multiset Jaccard similarity.

Texts with identical shingle bags are deduplicated into one node. Nodes that share an LSH bucket are
candidates. They are compared in tiles of bounded size, and each tile emits a spanning forest rather
than all matching pairs. There are two passes:

1. Candidates are grouped by the smallest node id they share a bucket with. This shuffles each bag
   once or twice and connects almost all of a near-duplicate group, regardless of its size.
2. Buckets whose members are now in a single cluster are resolved. In the rest, members outside the
   highest-weight cluster are compared with all members, so no candidate edge is missed.

Shared boilerplate or templates fill buckets with false positives. Before the second pass, large
buckets are pruned of texts that provably match no other member.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns
from bidlens.llm.bag_minhash import (
    ShingleBags,
    compute_band_keys,
    compute_signatures,
    pairwise_jaccard,
)
from bidlens.llm.components import component_labels, merge_labels
from bidlens.llm.frames import column, look_up, make_text_udf, with_struct_fields
from bidlens.scale.joins import get_first_per_key, skew_join
from bidlens.scale.staging import (
    release_staged,
    stage_table,
    stage_and_release_intermediates,
    stage_with_metrics,
)

_SIGNATURE_TYPE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "buckets": pa.list_(pa.int64())}
)
# At this bucket size and above, counting shingles once is cheaper than shuffling bags per band.
_LARGE_BUCKET_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s^band_rows)^bands. With the
    defaults, this is 0.99994 at the threshold and higher above it. A tile holds one or two blocks
    of about `block_texts` texts, or fewer if a block would exceed `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_texts: int = 512
    block_shingles: int = 1 << 19

    def sign(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return the digest, size and LSH bucket keys of each text's shingle bag."""
        bags = ShingleBags(texts, self.shingle_words)
        digests = pa.array(
            [blake2b(bag, digest_size=16).digest() for bag in bags], pa.binary()
        )
        keys = compute_band_keys(
            compute_signatures(bags, self.bands * self.band_rows), self.bands
        ).ravel()
        offsets = np.arange(0, len(keys) + 1, self.bands, np.int32)
        columns = [digests, bags.sizes, pa.ListArray.from_arrays(offsets, keys)]
        return pa.StructArray.from_arrays(columns, type=_SIGNATURE_TYPE)

    def shingle(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the shingle bag of each text."""
        bags = ShingleBags(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            bags.offsets.astype(np.int32), bags.shingles.view(np.int64)
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges (a, b) between the labels of similar (label, bag) rows."""
        bags = [bag.values.to_numpy().view(np.uint64) for bag in tile["bag"]]
        left, right = np.nonzero(pairwise_jaccard(bags) >= self.threshold)
        labels = tile["label"].combine_chunks().dictionary_encode()
        label_indices = labels.indices.to_numpy()
        unmerged = np.arange(len(labels.dictionary))
        merged = merge_labels(unmerged, label_indices[left], label_indices[right])
        edges = {"a": labels.dictionary, "b": labels.dictionary.take(merged)}
        return pa.table(edges).filter(merged != unmerged)


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster near duplicates and return one row per id with its `class_id` and `kept` flag.

    Two texts share an edge if the weighted Jaccard similarity of their word shingles meets the
    threshold, and never otherwise. Clusters are the connected components. `class_id` is the
    cluster's smallest id, and `kept` is true for that id. Words are tokenised as in
    `arrays.TokenizedTexts`.

    A text shorter than one shingle only matches texts with the same words, and a text with no words
    only matches identical texts. Null text is treated as empty, and texts are never truncated. Rows
    that share an id count as one document, rows with a null id are dropped, and other columns are
    ignored. Empty input gives empty output.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    clusters = stage_and_release_intermediates(
        lambda: _assign_clusters(texts.filter("id IS NOT NULL"), likeness)
    )
    is_canonical = F.col("id") == F.col("class_id")
    return clusters.select(
        F.col("id").alias(id_column), "class_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one row per cluster from `cluster_near_duplicates`, plus all rows with a null id.

    The schema is unchanged. Only rows with duplicate ids are shuffled to select one of them.
    """
    clusters = cluster_near_duplicates(docs, id_column, text_column, likeness)
    rows = docs.select(column(id_column).alias("id"), F.struct("*").alias("row"))
    keep_flags, metrics = stage_with_metrics(
        clusters.toDF("id", "class_id", "kept")
        .join(rows.groupBy("id").count(), "id")
        .filter("NOT kept OR count > 1")
        .select("id", "kept"),
        count="count(*)",
        repeated="count_if(kept)",
    )
    flagged = look_up(rows, keep_flags, metrics["count"], ["id"])
    deduplicated = flagged.filter("kept IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            get_first_per_key(flagged.filter("kept"), ["id"], [F.to_json("row")])
        )
    return deduplicated.select("row.*")


def _assign_clusters(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    signature_udf = make_text_udf(
        texts.sparkSession, likeness.sign, _SIGNATURE_TYPE, portion_bytes=1 << 17
    )
    signatures = stage_table(
        with_struct_fields(texts, signature_udf(F.col("text"))).drop("text")
    )
    nodes = stage_table(get_first_per_key(signatures, ["digest"], ["id"]))
    members = stage_table(_find_candidate_buckets(nodes, likeness))
    bags = _build_candidate_bags(texts, members, likeness)
    labels = component_labels(_links(_build_primary_tiles(bags, likeness), likeness))

    candidates = _prune_large_buckets(members, bags, likeness)
    second_pass_edges = _links(
        _build_unresolved_tiles(candidates, labels, bags, likeness), likeness
    )
    labels = component_labels(second_pass_edges.union(labels))
    release_staged(bags, members)

    node_clusters = nodes.selectExpr("digest", "id AS node").join(
        labels, "node", "left"
    )
    digest_clusters = node_clusters.selectExpr(
        "digest", "coalesce(component, node) AS class_id"
    )
    clustered = skew_join(
        signatures.select("id", "digest"), digest_clusters, ["digest"]
    )
    return clustered.groupBy("id").agg(*alias_columns(class_id="min(class_id)"))


def _find_candidate_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return (bucket, id, weight, home, shortest) rows for buckets with more than one node.

    `weight` is the block capacity the node uses, and `home` is the bucket's smallest id. `shortest`
    is the minimum bag size for large buckets, and null otherwise.
    """
    weight = (
        f"greatest(size, {likeness.block_shingles // likeness.block_texts}) AS weight"
    )
    entries = nodes.selectExpr("explode(buckets) AS bucket", "id", "size", weight)
    min_bag_size = f"if(count(*) >= {_LARGE_BUCKET_THRESHOLD}, min(size), NULL)"
    buckets = entries.groupBy("bucket").agg(
        *alias_columns(home="min(id)", shortest=min_bag_size, n="count(*)")
    )
    return skew_join(entries, buckets.filter("n > 1"), ["bucket"]).drop("size", "n")


def _build_candidate_bags(
    texts: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build uniquely numbered shingle bags, re-shingling only the nodes that share a bucket."""
    aggregations = alias_columns(
        home="min(home)", weight="max(weight)", shortest="min(shortest)"
    )
    node_stats, metrics = stage_with_metrics(
        members.groupBy("id").agg(*aggregations), count="count(*)"
    )
    candidates = look_up(texts, node_stats, metrics["count"], ["id"], "inner")
    shingle_udf = make_text_udf(
        texts.sparkSession, likeness.shingle, pa.list_(pa.int64())
    )
    new_columns = alias_columns(
        bag=shingle_udf(F.col("text")), number=F.monotonically_increasing_id()
    )
    return stage_table(candidates.select(*node_stats.columns, *new_columns))


def _prune_large_buckets(
    members: DataFrame, bags: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Remove texts from large buckets if their similarity upper bound is below the threshold.

    Shingles unique to one text across the large buckets cannot be in any intersection. They still
    count towards the union with any other bag, whose size is at least `shortest`.
    """
    in_large_bucket = "shortest IS NOT NULL"
    aggregations = alias_columns(
        number="min(number)", last="max(number)", uses="count(*)"
    )
    exclusive_counts = (
        bags.filter(in_large_bucket)
        .selectExpr("number", "explode(bag) AS shingle")
        .groupBy("shingle")
        .agg(*aggregations)
        .filter("number = last")
        .groupBy("number")
        .agg(*alias_columns(own="sum(uses)"))
    )
    sizes = bags.filter(in_large_bucket).selectExpr(
        "id", "number", "shortest", "size(bag) AS size"
    )
    upper_bound = F.expr(
        "coalesce((size - own) / (own + greatest(shortest, size - own)), 1)"
    )
    candidates = sizes.join(exclusive_counts, "number", "left").filter(
        upper_bound >= likeness.threshold
    )
    retained_members = members.filter(in_large_bucket).join(
        candidates, "id", "left_semi"
    )
    return retained_members.unionByName(members.filter(f"NOT {in_large_bucket}"))


def _build_primary_tiles(bags: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """A home with several blocks is dealt out twice, so that its blocks overlap."""
    block_counts = bags.groupBy("home").agg(
        *alias_columns(blocks=_blocks("sum(weight)", likeness))
    )
    salted = skew_join(bags, block_counts, ["home"]).withColumn(
        "deal", F.expr("explode(sequence(1, least(blocks, 2)))")
    )
    tile_key = "struct(home, deal, pmod(xxhash64(id, deal), blocks) AS block)"
    return salted.selectExpr(f"{tile_key} AS tile", "id AS label", "bag")


def _build_unresolved_tiles(
    members: DataFrame, labels: DataFrame, bags: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build second-pass tiles for buckets that still span multiple clusters.

    Each block of members outside the bucket's highest-weight cluster is paired with every other
    block in the bucket. Buckets with identical members are deduplicated, since a small group often
    collides in many bands.
    """
    labelled = members.join(labels.toDF("id", "component"), "id", "left").selectExpr(
        "bucket", "id", "weight", "coalesce(component, id) AS label"
    )
    clusters = labelled.groupBy("bucket", "label").agg(
        *alias_columns(weight="sum(weight)", ids="bit_xor(xxhash64(id))")
    )
    buckets = clusters.groupBy("bucket").agg(
        *alias_columns(
            heaviest="max(struct(weight, label)).label",
            stray_blocks=_blocks("sum(weight) - max(weight)", likeness),
            class_blocks=_blocks("max(weight)", likeness),
            ids="bit_xor(ids)",
        )
    )
    unresolved = get_first_per_key(
        buckets.filter("stray_blocks > 0"), ["heaviest", "ids"], ["bucket"]
    )
    block_pairs = skew_join(labelled, unresolved, ["bucket"]).selectExpr(
        "bucket",
        "id",
        "label",
        "if(label = heaviest, stray_blocks + pmod(xxhash64(id), class_blocks),"
        " pmod(xxhash64(id), stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + if(label = heaviest, 0, class_blocks) - 1)) AS other",
    )
    tile_key = (
        "struct(bucket, least(block, other) AS low, greatest(block, other) AS high)"
    )
    assignments = block_pairs.filter("block <> other").selectExpr(
        f"{tile_key} AS tile", "id", "label"
    )
    return skew_join(assignments, bags.select("id", "bag"), ["id"]).drop("id")


def _blocks(weight: str, likeness: SimilarityConfig) -> str:
    return f"ceil(({weight}) / {likeness.block_shingles})"


def _links(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = tiles.selectExpr("label AS a", "label AS b").schema.toNullable()
    return tiles.groupBy("tile").applyInArrow(lambda tile: likeness.link(tile), schema)
