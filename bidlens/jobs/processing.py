"""Jobs that turn raw records into the processed CSV: validation, cleaning and anomaly flagging.

Every job writes rejected files and records, with their text and validation result, to `quarantine`
as JSON Lines. A rerun replaces the previous outputs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation

from bidlens.console import Echo, format_metrics, format_table
from bidlens.functions.columns import alias_columns
from bidlens.functions.competition import LARGE_GAP_THRESHOLD
from bidlens.operators.anomalies import flag_duplicates_and_anomalies
from bidlens.operators.audit import anomaly_totals, processing_summary
from bidlens.operators.cleaning import clean_records, mark_duplicates
from bidlens.operators.records import ACCEPTED_FILTER, validate_records, select_verdicts
from bidlens.scale.staging import stage_table
from bidlens.schemas import CLEANED_COLUMNS, PROCESSED_COLUMNS
from bidlens.sources.processed_csv import read_csv, write_csv
from bidlens.sources.versions import VersionedOutput


class InputValidationError(ValueError):
    """Raised in strict mode when files or records fail schema validation."""


def run_validation(
    records: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Validate the output of `split_records` and return all validation results."""
    results_df = stage_table(select_verdicts(validate_records(records)))
    set_aside(results_df.filter(f"NOT {ACCEPTED_FILTER}"), quarantine, strict)
    return results_df


def run_cleaning(
    records: DataFrame,
    output: str,
    quarantine: str,
    strict: bool = False,
    echo: Echo = print,
) -> DataFrame:
    """Flatten and clean the records, save them as CSV, and return the saved rows."""
    valid_df, rejected_df = clean_records(validate_records(records))
    rejection_counts = set_aside(rejected_df, quarantine, strict)
    observation = Observation()
    cleaned_df = (
        mark_duplicates(valid_df)
        .select(*CLEANED_COLUMNS)
        .observe(
            observation,
            *alias_columns(
                records="count_if(eval_no <= 1)",
                rows="count(*)",
                complete_rows="count_if(is_complete)",
                duplicate_rows="count_if(is_duplicate)",
            ),
        )
    )
    with VersionedOutput(records.sparkSession, output).publishing() as path:
        write_csv(cleaned_df, path)
    echo(
        format_metrics(
            f"Cleaned rows saved to {path}", observation.get | rejection_counts
        )
    )
    return read_csv(records.sparkSession, path, CLEANED_COLUMNS)


def run_processing(
    records: DataFrame,
    output: str,
    quarantine: str,
    gap_threshold: float = LARGE_GAP_THRESHOLD,
    strict: bool = False,
    note: str = "",
    echo: Echo = print,
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Clean and flag the records, save them as CSV, print a summary, and return the rows.

    `added` appends custom columns. Those named `anomaly_...` are included in the anomaly counts.
    """
    valid_df, rejected_df = clean_records(validate_records(records))
    rejection_counts = set_aside(rejected_df, quarantine, strict)
    flagged_df = flag_duplicates_and_anomalies(valid_df, gap_threshold).select(
        *PROCESSED_COLUMNS
    )
    processed_df = stage_table(
        flagged_df.withColumns(dict(added)) if added else flagged_df
    )
    with VersionedOutput(records.sparkSession, output).publishing(note) as path:
        write_csv(processed_df, path)
    summary = processing_summary(processed_df).first().asDict()
    echo(format_metrics(f"Processed rows saved to {path}", summary | rejection_counts))
    echo(format_table("Anomalies", anomaly_totals(processed_df)))
    return processed_df


def set_aside(rejected: DataFrame, quarantine: str, strict: bool) -> dict[str, int]:
    """Quarantine rejected rows and return their counts. If any exist, strict mode raises after writing."""
    observation = Observation()
    count_exprs = alias_columns(
        rejected_files="count_if(record_no = 0)",
        rejected_records="count_if(record_no > 0)",
    )
    with VersionedOutput(rejected.sparkSession, quarantine).publishing() as path:
        rejected.hint("rebalance").observe(observation, *count_exprs).write.json(path)
    if strict and any(observation.get.values()):
        raise InputValidationError(
            format_metrics(f"input rejected, see {path}", observation.get)
        )
    return observation.get
