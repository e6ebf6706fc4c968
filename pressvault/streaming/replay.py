"""Backfill a stream's tables by replaying recorded crawls through it, one whole crawl at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pressvault.scratch import new_folder
from pressvault.session import parallelism, settings
from pressvault.sources.archives import write_archive_files
from pressvault.sources.files import move_folder
from pressvault.sources.filesystem import entries

StartStream = Callable[[str], StreamingQuery]


def _replay_crawls(
    spark: SparkSession, staging_dir: str, start_stream: StartStream
) -> None:
    """Run the stream once per crawl, in order, resuming from its checkpoint as it would on a monthly schedule."""
    input_dir = new_folder(spark, "watched")
    crawl_partitions = [
        name
        for name, entry in entries(staging_dir)
        if not entry.is_file and "=" in name
    ]
    # By default the file source lists each new file in its own task, which for small files is slower than reading them.
    with settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(spark)
            )
        },
    ):
        for name in sorted(
            crawl_partitions, key=lambda name: int(name.partition("=")[2])
        ):
            move_folder(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
            start_stream(input_dir).awaitTermination()


def replay_archives(archive_files: DataFrame, start_stream: StartStream) -> None:
    """Replay archive files through `start_stream(folder)`, whose query must terminate once it has caught up."""
    spark = archive_files.sparkSession
    _replay_crawls(
        spark,
        write_archive_files(archive_files, new_folder(spark, "recorded")),
        start_stream,
    )


def replay_captures(captures: DataFrame, start_stream: StartStream) -> None:
    """Replay captures through `start_stream(folder)`, whose query must terminate once it has caught up."""
    staging_dir = new_folder(captures.sparkSession, "recorded")
    captures.selectExpr("*", "batch_id AS crawl").write.partitionBy("crawl").parquet(
        staging_dir
    )
    _replay_crawls(captures.sparkSession, staging_dir, start_stream)
