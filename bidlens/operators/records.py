"""Validate raw records against the record schema and flatten them to one row per bid and vendor."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import alias_columns, evaluate_once
from bidlens.schemas import BID_FIELDS, EVALUATION_FIELDS, RESULT_FIELDS

ACCEPTED_FILTER = "verdict = 'accepted'"
VERDICT_COLUMNS = ("verdict", "unknown_fields", "rejected_text")

_PART_TYPES = {
    "bid": "map<string, string>",
    "result": "map<string, string>",
    "evaluations": "array<map<string, string>>",
}
# A part that casts to null is valid only if its key is missing; `result` may also be a JSON null.
_VALID_SHAPE_CONDITION = """
    (bid IS NOT NULL OR NOT map_contains_key(try_cast(record AS map<string, variant>), 'bid'))
    AND (result IS NOT NULL OR try_variant_get(record, '$.result', 'string') IS NULL)
    AND coalesce(forall(evaluations, evaluation -> evaluation IS NOT NULL),
                 try_variant_get(record, '$.evaluations') IS NULL)
"""


def validate_records(records: DataFrame) -> DataFrame:
    """Validate rows from `split_records` and parse bid, result and evaluations into string maps.

    `verdict` is the first applicable value of 'bad_file', 'bad_shape', 'unknown_field' and
    'accepted'. Missing keys are allowed. Rejected rows keep their JSON in `rejected_text`.
    """
    passthrough_columns = [
        name for name in records.columns if name not in ("record", "unreadable_text")
    ]
    part_exprs = {
        part: F.try_variant_get("record", f"$.{part}", dtype)
        for part, dtype in _PART_TYPES.items()
    }
    evaluation_keys = (
        "flatten(transform(evaluations, evaluation -> map_keys(evaluation)))"
    )
    unknown_fields = F.expr(
        f"""CASE WHEN {_VALID_SHAPE_CONDITION} THEN sort_array(concat(
                {_unknown_keys_sql("bid", "map_keys(bid)", BID_FIELDS)},
                {_unknown_keys_sql("result", "map_keys(result)", RESULT_FIELDS)},
                {_unknown_keys_sql("evaluations", evaluation_keys, EVALUATION_FIELDS)})) END"""
    )
    verdict = F.expr("""CASE WHEN record_no = 0 THEN 'bad_file'
                WHEN unknown IS NULL THEN 'bad_shape'
                WHEN size(unknown) > 0 THEN 'unknown_field'
                ELSE 'accepted' END""")
    return (
        records.select("*", F.inline(F.array(F.struct(*alias_columns(**part_exprs)))))
        .withColumn("unknown", evaluate_once(unknown_fields))
        .withColumn("verdict", verdict)
        .selectExpr(
            *passthrough_columns,
            "verdict",
            "coalesce(unknown, array()) AS unknown_fields",
            f"if({ACCEPTED_FILTER}, NULL, coalesce(unreadable_text, to_json(record))) AS rejected_text",
            *(f"if({ACCEPTED_FILTER}, {part}, NULL) AS {part}" for part in _PART_TYPES),
        )
    )


def select_verdicts(validated_records: DataFrame) -> DataFrame:
    """Drop the `bid`, `result` and `evaluations` columns from validated records."""
    return validated_records.drop(*_PART_TYPES)


def flatten_records(validated_records: DataFrame) -> DataFrame:
    """Explode to one row per evaluation, numbered by `eval_no`, repeating the bid and result.

    A record with no evaluations produces one row with `eval_no` 0. Missing keys default to ''
    or 0, while explicit nulls are preserved. `bid_id` always comes from the `bid` map.
    """
    passthrough_columns = select_verdicts(validated_records).columns
    result_fields = _without_bid_id(RESULT_FIELDS)
    return (
        validated_records.selectExpr(
            *passthrough_columns,
            *_build_field_exprs("bid", BID_FIELDS),
            *_build_field_exprs("result", result_fields),
            "evaluations",
        )
        .selectExpr("*", "posexplode_outer(evaluations) AS (offset, evaluation)")
        .selectExpr(
            *passthrough_columns,
            "coalesce(offset + 1, 0) AS eval_no",
            *BID_FIELDS,
            *result_fields,
            *_build_field_exprs("evaluation", _without_bid_id(EVALUATION_FIELDS)),
        )
    )


def _unknown_keys_sql(part: str, keys_expr: str, fields: Mapping[str, str]) -> str:
    known_keys = ", ".join(f"'{field}'" for field in fields)
    unknown_keys = f"array_except(coalesce({keys_expr}, array()), array({known_keys}))"
    return f"transform({unknown_keys}, key -> concat('{part}.', key))"


def _build_field_exprs(map_column: str, fields: Mapping[str, str]) -> list[str]:
    defaults = {"string": "''", "int": "0"}
    return [
        f"if(map_contains_key({map_column}, '{name}'), try_cast({map_column}['{name}'] AS {dtype}),"
        f" {defaults[dtype]}) AS {name}"
        for name, dtype in fields.items()
    ]


def _without_bid_id(fields: Mapping[str, str]) -> dict[str, str]:
    return {name: dtype for name, dtype in fields.items() if name != "bid_id"}
