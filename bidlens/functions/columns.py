"""Helpers for building projections and aggregations."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL expression or column with its keyword, for use in `select` and `agg`."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of downstream use.

    Catalyst pushes a filter below a projection by inlining the projected expression into it.
    A single-element generator blocks this predicate pushdown and prevents the re-evaluation.
    """
    return F.explode(F.array(expr))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so scans need no Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
