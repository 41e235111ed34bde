"""Build packed training sequences from a table of raw documents.

    spark-submit --py-files bidlens.zip corpus_pipeline.py TABLES OUTPUT

`TABLES` holds `documents`, `labels` and `benchmark`; TOKENIZER_DIR points to the tokenizer files.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm import stages
from bidlens.llm.packing import assemble_sequences
from bidlens.session import build_session

STAGES = [
    ("toxicity", stages.without_toxic),
    ("language_id", stages.in_known_languages),
    ("near_dedup", stages.without_near_duplicates),
    ("decontamination", stages.without_leaks),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return chunks of the documents that pass every filter, with IDs and sequence assignments."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and save its sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
