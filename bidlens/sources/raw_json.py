"""Raw JSON records, stored as one JSON array per file or as JSON Lines.

Records are parsed to VARIANT, which, unlike a declared schema, distinguishes a missing key from
an explicit null and preserves unknown keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns, evaluate_once
from bidlens.scale.staging import ensure_parallelism
from bidlens.sources.files import Location, get_input_files
from bidlens.sources.tables import SCHEMAS
from bidlens.sources.versions import VersionedOutput

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# VARIANT preserves integers of up to 38 digits and rounds longer ones. The last pattern matches
# the next long integer by skipping strings, other numbers and all remaining characters.
_LONG_INTEGER_PATTERN = r"-?[1-9]\d{38,}+(?![.eE]|\s*:)"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OTHER_NUMBER_PATTERN = rf"(?!{_LONG_INTEGER_PATTERN})[-\d][-+.\deE]*+"
_NEXT_LONG_INTEGER_PATTERN = rf'\G((?:{_STRING_PATTERN}|{_OTHER_NUMBER_PATTERN}|[^"\d-]++)*+)({_LONG_INTEGER_PATTERN})'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from `path`, which holds either the extraction job's output or raw files."""
    output = VersionedOutput(spark, path)
    if output.was_started():
        return read_record_lines(spark, output.current().path)
    files = read_raw_files(spark, path)
    if "file_path" not in files.columns:
        return split_records(ensure_parallelism(files))
    # A single JSON file may hold all records, so rebalance after splitting it.
    return split_records(files).hint("rebalance")


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per raw file with its `content`, from a `.parquet` table or from JSON files.

    For JSON files, `file_path` holds the source path. `file_id` is a hash of path, modification
    time and content, so a file overwritten in place is treated as a new file.
    """
    path = Location(spark, path).require("raw input")
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["raw_files"]).parquet(path)
    non_empty_files = spark.read.text(path, wholetext=True).select(
        *alias_columns(
            file_path="_metadata.file_path",
            written_at="_metadata.file_modification_time",
            landed_at="_metadata.file_modification_time",
            content="value",
        )
    )
    files = non_empty_files.unionByName(
        _list_empty_files(spark, path), allowMissingColumns=True
    )
    return files.selectExpr("xxhash64(file_path, written_at, content) AS file_id", "*")


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for, without reading content."""
    files = spark.read.format("binaryFile").load(path)
    metadata_path_expr = "regexp_replace(value, '^([^/]*):///', '$1:/') AS file_path"
    listed_files = get_input_files(files).selectExpr(metadata_path_expr)
    return listed_files.subtract(files.select("_metadata.file_path"))


def split_records(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into one `record` per row, with a 1-based `record_no`.

    A file that is not exactly one JSON array yields one row with `record_no` 0 and its text in
    `unreadable_text`. The file's other columns are passed through.
    """
    _allow_duplicate_json_keys(files.sparkSession)
    passthrough_cols = [column for column in files.columns if column != "content"]
    # The parser ignores anything after the first value. To detect trailing content, wrap the text
    # in an outer array and append its own hash as a sentinel.
    quoted_json = _quote_long_integers(F.col("content"))
    with_hash = F.concat(
        F.lit("["), quoted_json, F.expr("concat(',[', xxhash64(content), ']]')")
    )
    parsed_df = files.withColumn(
        "wrapped", F.from_json(with_hash, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    )
    sentinel_expr = "try_cast(get(get(wrapped, 1), 0) AS bigint)"
    elements = F.expr(f"if({sentinel_expr} = xxhash64(content), wrapped[0], NULL)")
    return (
        parsed_df.select(
            *passthrough_cols, "content", evaluate_once(elements).alias("elements")
        )
        .filter("elements IS NULL OR size(elements) > 0")
        .withColumn("unreadable_text", F.expr("if(elements IS NULL, content, NULL)"))
        .selectExpr(
            *passthrough_cols,
            "unreadable_text",
            "posexplode_outer(elements) AS (offset, record)",
        )
        .selectExpr(
            *passthrough_cols,
            "coalesce(offset + 1, 0) AS record_no",
            "record",
            "unreadable_text",
        )
    )


def _quote_long_integers(json_col: Column) -> Column:
    quoted_json = F.regexp_replace(json_col, _NEXT_LONG_INTEGER_PATTERN, '$1"$2"')
    return F.when(json_col.rlike(r"\d{39}"), quoted_json).otherwise(json_col)


def write_record_lines(records: DataFrame, path: str) -> None:
    """Write extracted records as JSON Lines so they can be read back in parallel."""
    records.write.json(path, ignoreNullFields=False)


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_record_lines` output in the `split_records` schema, using `run_id` as `file_id`."""
    _allow_duplicate_json_keys(spark)
    records = ensure_parallelism(spark.read.text(path)).select(
        evaluate_once(F.parse_json("value")).alias("record")
    )
    return records.select(
        *alias_columns(
            file_id="variant_get(record, '$.run_id', 'bigint')",
            record_no="variant_get(record, '$.record_no', 'int')",
            record="record",
            unreadable_text="string(NULL)",
        )
    )


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    # Only available as a session config; without it, one duplicate key invalidates a whole file.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
