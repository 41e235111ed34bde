"""Read and write the processed CSV consumed by the insights job and spreadsheet users."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.schemas import PROCESSED_COLUMNS, to_ddl
from bidlens.sources.files import Location, MissingInputError
from bidlens.sources.versions import VersionedOutput

# The exact strings that CSV readers commonly treat as missing values.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Multiline CSV is not splittable, so one task reads each file; this keeps files near 100 MB.
ROWS_PER_FILE = 200_000

# Quotes are doubled as in RFC 4180. An explicit line separator preserves CRLF inside values.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header, quoted so that any string round-trips unchanged."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession, path: str, columns: dict[str, str], line_sep: str = "\n"
) -> DataFrame:
    """Read `write_csv` output, returning '' for empty strings and failing on malformed rows."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, to_ddl(columns), lineSep=line_sep).fillna("")


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read processed rows for the insights job, replacing NA strings with null.

    `path` is a job's versioned output, a single CSV file, or a folder with a `_SUCCESS` marker.
    The header determines which columns are present; their types are declared, never inferred.
    """
    if not (
        Location(spark, path).is_file() or Location(spark, f"{path}/_SUCCESS").is_file()
    ):
        path = VersionedOutput(spark, path).current().path
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        raise MissingInputError(f"processed CSV is empty: {path}")
    columns = {
        name: PROCESSED_COLUMNS.get(name, "string") for name in next(csv.reader(header))
    }
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    return replace_na_with_null(read_csv(spark, path, columns, line_sep))


def replace_na_with_null(df: DataFrame) -> DataFrame:
    """Replace `NA_VALUES` with null in every string column; case and whitespace must match."""
    na_literals = ", ".join(f"'{value}'" for value in NA_VALUES)
    return df.withColumns(
        {
            name: F.expr(f"if(`{name}` IN ({na_literals}), NULL, `{name}`)")
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
