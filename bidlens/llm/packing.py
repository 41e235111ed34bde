"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Bin packing is solved once for the whole corpus using its histogram of chunk lengths. Each chunk is
then assigned a position based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.bin_packing import Bins, pack_histogram
from bidlens.llm.frames import column, columns_except, look_up, make_text_udf
from bidlens.llm.token_ids import ID_BYTES, CHUNK_BYTES, Encoder
from bidlens.scale.ordered import with_running_totals
from bidlens.scale.staging import stage_table, stage_and_release_intermediates

_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns one row per chunk with the document's other columns plus `piece` (zero-based chunk
    index), `start` (token offset in the document), `length` and `ids` (little-endian uint32).

    A null or empty text yields one chunk containing only `end_id`. Texts are never truncated,
    duplicate rows yield duplicate chunks, and empty input gives empty output. Existing columns with
    the four output names are overwritten.
    """
    chunk_fn = partial(_chunk_texts, Encoder(tokenizer_file), capacity, end_id)
    chunk_udf = make_text_udf(
        docs.sparkSession, chunk_fn, pa.list_(pa.binary()), CHUNK_BYTES
    )
    chunks = F.posexplode(chunk_udf(column(text_column))).alias("piece", "ids")
    passthrough_columns = columns_except(
        docs, [text_column, "piece", "start", "length", "ids"]
    )
    return docs.select(*passthrough_columns, chunks).select(
        *passthrough_columns,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"length(ids) DIV {ID_BYTES}").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and a contiguous `offset` based on its `length`.

    Chunk combinations that are provably part of an optimal packing are assigned first, and the rest
    are packed by best fit. Chunks of equal length are assigned in the given `order`, nulls first,
    so the result does not depend on partitioning.

    Raises `ValueError` if a length exceeds the capacity. Rows whose length is null or below 1 get a
    null `sequence_id` and `offset`. Duplicate rows get separate positions, and empty input gives
    empty output. Existing columns with the two output names are overwritten.
    """
    rows = stage_table(
        chunks.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("length").cast("long").alias("size"),
            F.struct(*map(column, order)).alias("order"),
            F.struct(*columns_except(chunks, ["sequence_id", "offset"])).alias("row"),
        )
    )
    sizes = rows.filter("size > 0").selectExpr(
        "number", "size", "`order` AS turn", "1 AS rank"
    )
    overflow_size = capacity + 1
    histogram = dict(
        sizes.groupBy(F.least("size", F.lit(overflow_size))).count().collect()
    )
    if overflow_size in histogram:
        raise ValueError(
            f"{histogram[overflow_size]} pieces are longer than the capacity of {capacity}"
        )
    # The slot table's size is bounded by the capacity, regardless of corpus size.
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(pack_histogram(histogram, capacity))
    )

    def assign_positions() -> DataFrame:
        ranked = with_running_totals(sizes, ["size"], ["turn", "number"], ["rank"])
        return (
            ranked.join(F.broadcast(slots), "size")
            .filter("rank_before >= first_rank AND rank_before < end_rank")
            .selectExpr(
                "number",
                "first_sequence + (rank_before - first_rank) DIV each AS sequence_id",
                "first_offset + (rank_before - first_rank) % each * size AS offset",
            )
        )

    packed = look_up(
        rows,
        stage_and_release_intermediates(assign_positions),
        sum(histogram.values()),
        ["number"],
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and chunk start `offsets`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _chunk_texts(
    encoder: Encoder, capacity: int, end_id: int, texts: Sequence[bytes]
) -> pa.ListArray:
    end_token = end_id.to_bytes(ID_BYTES, "little")
    step = capacity * ID_BYTES
    documents = (ids + end_token for ids in encoder.encode(texts))
    chunks = [
        [ids[start : start + step] for start in range(0, len(ids), step)]
        for ids in documents
    ]
    return pa.array(chunks, pa.list_(pa.binary()))


def _build_slot_table(packing: list[Bins]) -> pa.Table:
    """Return the range of chunk ranks assigned to each length in each group of identical bins."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for bins in packing:
        offset = 0
        for size, chunks_per_bin in bins.contents:
            end_rank = next_rank[size] + chunks_per_bin * bins.count
            slots.append(
                (size, next_rank[size], end_rank, chunks_per_bin, sequence_id, offset)
            )
            next_rank[size], offset = end_rank, offset + size * chunks_per_bin
        sequence_id += bins.count
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
