"""Console output helpers for job summaries."""

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

Echo = Callable[[str], None]

MAX_PRINTED_ROWS = 100


def to_stderr(text: str) -> None:
    """Print to stderr, keeping stdout free for results."""
    print(text, file=sys.stderr)


def format_metrics(title: str, metrics: Mapping[str, object]) -> str:
    """Format a title followed by one line per metric."""
    width = max(map(len, metrics), default=0)
    return "\n".join(
        [title, *(f"  {k:<{width}}  {_format_cell(v)}" for k, v in metrics.items())]
    )


def format_table(title: str, df: DataFrame) -> str:
    """Format up to `MAX_PRINTED_ROWS` rows as a titled table, noting any truncation."""
    rows = df.take(MAX_PRINTED_ROWS + 1)
    table = [
        df.columns,
        *([_format_cell(value) for value in row] for row in rows[:MAX_PRINTED_ROWS]),
    ]
    widths = [max(map(len, column)) for column in zip(*table)]
    lines = ["  " + "  ".join(map(str.ljust, row, widths)).rstrip() for row in table]
    return "\n".join(
        [title, *lines, *(["  (more rows)"] if len(rows) > MAX_PRINTED_ROWS else [])]
    )


def _format_cell(value: object) -> str:
    if isinstance(value, float):
        return f"{value:,.3f}".rstrip("0").rstrip(".")
    return "-" if value is None else str(value)
