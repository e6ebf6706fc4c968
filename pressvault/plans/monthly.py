"""Monthly job: archive the previous crawl, then stage and ingest the new one."""

from pressvault.plans.ingest import IngestOptions, ingest_files
from pressvault.sources.archives import get_crawl_folder, list_archives
from pressvault.sources.files import copy_files, move_folder
from pressvault.sources.filesystem import create_folder, entries, qualify_location
from pressvault.store.pages import PageStore


def _archive_staged_crawl(
    store: PageStore, staged_dir: str, processed_dir: str
) -> None:
    if not store.unseen_files(list_archives(store.spark, staged_dir)).isEmpty():
        raise RuntimeError(
            f"{staged_dir} was staged but not ingested; run that crawl again first."
        )
    move_folder(store.spark, staged_dir, processed_dir)


def run_monthly(
    store: PageStore,
    crawl_dir: str,
    staging_dir: str,
    batch_id: int,
    options: IngestOptions = IngestOptions(),
) -> None:
    """Copy a crawler's `.warc.gz` files to `<staging_dir>/incoming` and ingest them as crawl `batch_id`.

    Earlier crawls are moved from there to `<staging_dir>/processed`; no archive is ever deleted. A failed run is safe
    to retry. Each run's metrics are recorded in the store's `runs` table.
    """
    spark = store.spark
    store.refresh()
    incoming_dir = qualify_location(spark, f"{staging_dir}/incoming")
    batch_dir = get_crawl_folder(incoming_dir, batch_id)
    for name, entry in entries(incoming_dir):
        if not entry.is_file and f"{incoming_dir}/{name}" != batch_dir:
            _archive_staged_crawl(
                store, f"{incoming_dir}/{name}", f"{staging_dir}/processed/{name}"
            )
    create_folder(batch_dir)
    copy_files(list_archives(spark, crawl_dir), batch_dir)
    ingest_files(store, list_archives(spark, batch_dir), options, batch_id)
