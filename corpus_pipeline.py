"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
their input columns. Handling of nulls, duplicate rows and empty tables is defined by each stage's operator.

    python corpus_pipeline.py --documents /data/documents --output /data/training
"""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from pressvault.llm.quality import drop_low_quality
from pressvault.llm.recipe import (
    SIMHASH_CONFIG,
    MIN_REPEAT_BYTES,
    build_packing_manifest,
    plan_source_mix,
    training_sequences,
)
from pressvault.llm.resumable import StepResult, Step, run_steps
from pressvault.llm.simhash import drop_near_duplicates
from pressvault.llm.suffix_dedup import remove_repeated_substrings
from pressvault.llm.tables import (
    materialize_with_cleanup,
    unpack_row_struct,
    working_tables,
    pack_row_struct,
)
from pressvault.scratch import Materializer
from pressvault.session import get_session


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_copies(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of any duplicate row."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG, keep)


def cut_repeats(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Remove repeated substrings and update `n_chars`. All rows are retained, even if their text becomes empty."""
    deduped_df = remove_repeated_substrings(
        pack_row_struct(docs, col("doc_id"), col("text")), MIN_REPEAT_BYTES, keep=keep
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(size("removed_spans") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_row_struct(deduped_df, **updated_columns)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Resample to the source mix. Each document appears zero, one or two times, always with its original id."""
    return plan_source_mix(docs, keep).documents()


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Return a manifest of each chunk's position in the sequences. A document sampled twice is packed twice."""
    return build_packing_manifest(docs, keep)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", drop_copies),
    ("suffix_dedup", cut_repeats),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `<sf_dir>/documents.parquet`, each on the Parquet table that the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with working_tables(spark) as pipeline_materializer:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            materialize_output = (
                materialize_with_cleanup
                if stage_number == len(STAGES)
                else pipeline_materializer
            )
            with working_tables(spark) as stage_materializer:
                docs = materialize_output(
                    stage(spark, docs, sf_dir, stage_materializer)
                )
    return docs


def run_with_checkpoints(docs: DataFrame, checkpoint_dir: str) -> list[StepResult]:
    """Like `run`, but checkpoint each stage in `checkpoint_dir` and output token sequences instead of a manifest.

    After a crash, the same call resumes after the last completed stage. Different input needs a different directory.
    """

    def as_step(stage: Callable[..., DataFrame]) -> Step:
        return lambda df, keep: stage(df.sparkSession, df, checkpoint_dir, keep)

    steps = [(name, as_step(stage)) for name, stage in STAGES[:-1]]
    return run_steps(docs, [*steps, ("sequences", training_sequences)], checkpoint_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack documents. Prints one line for each stage."
    )
    parser.add_argument(
        "--documents",
        required=True,
        help="a Parquet table with doc_id, text and source",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of an interrupted run on the same table",
    )
    args = parser.parse_args(argv)
    for step_result in run_with_checkpoints(
        get_session().read.parquet(args.documents), args.output
    ):
        print(json.dumps(step_result._asdict()))


if __name__ == "__main__":
    main()
