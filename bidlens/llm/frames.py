"""DataFrame helpers shared across operators."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bidlens.functions.columns import quoted
from bidlens.llm.arrays import chunk_slices, release_unused_memory
from bidlens.scale.joins import skew_join

# Maximum row count for broadcasting a narrow table (tens of megabytes).
BROADCAST_ROWS = 500_000

# Spark's default batch size of 10,000 rows suits short rows. For documents, the copies of one batch
# in the executor and its Python worker would use hundreds of megabytes.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)

_applications_with_package: set[str] = set()


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def columns_except(rows: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return all columns not named in `excluded`, ignoring case."""
    excluded_names = {name.lower() for name in excluded}
    return [column(name) for name in rows.columns if name.lower() not in excluded_names]


def with_struct_fields(
    rows: DataFrame, struct: Column, transform: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Expand `struct`, or `transform(struct)`, into columns, replacing any with the same names.

    The struct is evaluated once per row, regardless of downstream filters on its fields.
    """
    fields = F.inline(
        F.transform(F.array(struct), transform) if transform else F.array(struct)
    )
    return rows.select(*columns_except(rows, rows.select(fields).columns), fields)


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    count: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a narrow lookup table of `count` rows, by broadcast if small and by shuffle otherwise."""
    if count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(rows, lookup_df, keys, how)


def deterministic_uniform(*values: Column) -> Column:
    """Hash `values` to a uniform number in [0, 1) for reproducible sampling."""
    return F.pmod(F.xxhash64(*values), 1 << 52) / (1 << 52)


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[list[bytes]], pa.Array],
    result: pa.DataType,
    portion_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from `batch_fn`, which returns one value per UTF-8 text.

    Nulls are passed as empty texts. `batch_fn` receives whole texts in chunks of about
    `portion_bytes`, so a task's working memory depends only on the longest text. Spark has no
    per-UDF byte limit for Arrow batches, so this sets a session-wide one unless already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    broadcast_fn = broadcast_value(spark, batch_fn)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_unused_memory()
        for texts in batches:
            for chunk in chunk_slices(texts, portion_bytes):
                yield broadcast_fn.value(texts[chunk].fill_null(b"").to_pylist())

    udf = F.arrow_udf(apply, from_arrow_type(result))
    return lambda text: udf(F.make_valid_utf8(text).cast("binary"))


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or table of bounded size to the workers, which cache it across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this library so workers can import it even where it is not installed."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    path = Path(SparkFiles.getRootDirectory(), f"bidlens-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(path, "w") as archive:
        _add_sources(archive, files("bidlens"), "bidlens")
    sc.addPyFile(str(path))
    _applications_with_package.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
