"""Run a pipeline with checkpoints, so that a failed job resumes after its last completed step.

Each step attempt writes to its own directory and then commits by creating a success marker that identifies it. Later
jobs only follow the markers, so they never read partial output and never need to overwrite or delete anything.

    <checkpoint_dir>/<number>-<step>/rows-<random>/*.parquet
    <checkpoint_dir>/<number>-<step>/finished-<random>
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pressvault.llm.tables import eager_shuffle_cleanup, working_tables
from pressvault.scratch import Materializer
from pressvault.sources.filesystem import get_hadoop_path, qualify_location

_SUCCESS_MARKER_PREFIX = "finished-"

# A DataFrame transformation. Tables materialized through the second argument are retained until its output is written.
Step = Callable[[DataFrame, Materializer], DataFrame]


class StepResult(NamedTuple):
    """A step's output location and row count, and whether the output was reused from an earlier job."""

    step: str
    location: str
    rows: int
    resumed: bool


def run_steps(
    df: DataFrame, steps: Sequence[tuple[str, Step]], checkpoint_dir: str
) -> list[StepResult]:
    """Run each named step on the previous step's saved output, skipping steps already committed in `checkpoint_dir`.

    A checkpoint directory is tied to one input and one sequence of steps, and supports one job at a time. Raises
    `ValueError` if a step is committed but an earlier one is not, since their outputs would be inconsistent.
    """
    spark = df.sparkSession
    step_dirs = [
        f"{qualify_location(spark, checkpoint_dir)}/{number}-{name}"
        for number, (name, _) in enumerate(steps, 1)
    ]
    committed_paths = [
        _find_committed_output(spark, step_dir) for step_dir in step_dirs
    ]
    if None in committed_paths and any(committed_paths[committed_paths.index(None) :]):
        raise ValueError(
            f"{step_dirs[committed_paths.index(None)]} is unfinished, but a later step is not. Use a new folder."
        )

    results = []
    for (name, step), step_dir, committed_path in zip(
        steps, step_dirs, committed_paths
    ):
        location = committed_path or _run_attempt(df, step, step_dir)
        df = spark.read.parquet(location)
        results.append(
            StepResult(name, location, df.count(), resumed=committed_path is not None)
        )
    return results


def _find_committed_output(spark: SparkSession, step_dir: str) -> str | None:
    filesystem, path = get_hadoop_path(spark, step_dir)
    names = (
        [status.getPath().getName() for status in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )
    attempt_ids = [
        name.removeprefix(_SUCCESS_MARKER_PREFIX)
        for name in names
        if name.startswith(_SUCCESS_MARKER_PREFIX)
    ]
    return f"{step_dir}/rows-{min(attempt_ids)}" if attempt_ids else None


def _run_attempt(df: DataFrame, step: Step, step_dir: str) -> str:
    spark, attempt_id = df.sparkSession, uuid4().hex
    with working_tables(spark) as materialize_temp:
        result = step(df, materialize_temp)
        with eager_shuffle_cleanup(spark):
            result.write.parquet(f"{step_dir}/rows-{attempt_id}")
    filesystem, marker_path = get_hadoop_path(
        spark, f"{step_dir}/{_SUCCESS_MARKER_PREFIX}{attempt_id}"
    )
    filesystem.createNewFile(marker_path)
    return f"{step_dir}/rows-{attempt_id}"
