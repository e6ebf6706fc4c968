"""Shared streaming utilities: sources, triggers and exactly-once micro-batch processing.

A page may reappear after years and late captures must always be counted, so state cannot be expired with a watermark.
The streams therefore keep their state on disk, in Parquet tables or in Spark's RocksDB state store.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pressvault.schemas import CAPTURE_COLUMNS, to_ddl
from pressvault.session import run_concurrently
from pressvault.store.buckets import Table
from pressvault.store.rewrites import merge_folders
from pressvault.store.table_set import Run, TableSet

MAX_FOLDERS = 64
_SMALL_FOLDER_BYTES = 1 << 30

# By default Spark ignores files over a week older than the newest one, which would drop late-arriving crawls.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_capture_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stream of captures from the Parquet files that arrive under a folder."""
    return (
        spark.readStream.schema(to_ddl(CAPTURE_COLUMNS))
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, e.g. `10 minutes`. If None, process the available input and stop."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def compact_tables(tables: TableSet, outputs: Sequence[Table]) -> None:
    """Merge the small folders of each table that has more than `MAX_FOLDERS` of them. Large ones are not rewritten."""

    def list_small_folders(table: Table) -> list[str]:
        return [
            folder
            for folder, sizes in tables.parts(table).items()
            if sum(sizes.values()) < _SMALL_FOLDER_BYTES
        ]

    if fragmented_tables := [
        table for table in outputs if len(list_small_folders(table)) > MAX_FOLDERS
    ]:
        run = tables.begin()
        run_concurrently(
            tables.spark,
            *(
                partial(merge_folders, run, table, list_small_folders(table))
                for table in fragmented_tables
            ),
        )
        run.commit()


def start_table_stream(
    stream_df: DataFrame,
    tables: TableSet,
    outputs: Sequence[Table],
    process_batch: Callable[[Run, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Commit each micro-batch to `outputs` as one run, recording its ID so that replayed batches are skipped.

    The output tables are compacted whenever they accumulate too many small folders.
    """
    stream_name = outputs[0].name

    def process_batch_once(batch_df: DataFrame, micro_batch_id: int) -> None:
        run = tables.begin()
        last_committed_ids = run.properties.setdefault("micro_batches", {})
        if micro_batch_id > last_committed_ids.get(stream_name, -1):
            process_batch(run, batch_df)
            last_committed_ids[stream_name] = micro_batch_id
            run.commit()
        else:
            # Spark's state store only advances if the batch is evaluated, so write it to the noop sink.
            batch_df.write.save(format="noop", mode="append")
        compact_tables(tables, outputs)

    return start(
        stream_df.writeStream.foreachBatch(process_batch_once),
        f"{tables.root}/_streams/{stream_name}",
        every,
    )
