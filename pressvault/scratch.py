"""Working tables in the shared folder named by `spark.checkpoint.dir`.

A result that is read more than once, or that ends an iteration, is written there as Parquet. Unlike a cache it
outlives lost executors, cuts the lineage, and gives the next plan column pruning and a true size.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from pressvault.sources.filesystem import get_hadoop_path, qualify_location

_log = logging.getLogger(__name__)

# Writes a DataFrame and returns the written table. Operators accept one so the caller controls the table's lifetime.
Materializer = Callable[[DataFrame], DataFrame]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pressvault-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the checkpoint directory."""
    return (
        f"{qualify_location(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"
    )


def write_table(rows: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    rows.write.parquet(folder, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame. The files are not cleaned up, since the caller's lazy plan may read them at any time."""
    return write_table(rows, new_folder(rows.sparkSession, "table"))


def materialize_with_metric(
    rows: DataFrame, agg_expr: str, materializer: Materializer = materialize
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with the value of a SQL aggregate expression over it."""
    materialized_df = materializer(rows)
    return materialized_df, materialized_df.selectExpr(agg_expr).first()[0]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the context exits."""
    folder = new_folder(spark, "temporary")
    try:
        yield lambda rows: write_table(rows, f"{folder}/{uuid4().hex}")
    finally:
        filesystem, path = get_hadoop_path(spark, folder)
        try:
            filesystem.delete(path, True)
        except Py4JJavaError as error:
            # Tasks of a failed job may still be writing here. Don't mask that failure with a cleanup error.
            _log.warning("Could not remove %s: %s", folder, error)
