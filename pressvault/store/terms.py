"""A persisted inverted index and its term dictionary.

Each write of postings (term entries) also writes a dictionary with every term's document frequency per file. Unlike the
postings, the dictionary is range-partitioned by term across all buckets. A lookup therefore reads one or two Parquet
pages to get its term frequencies, then opens only the postings files and document buckets listed there.

    <postings folder>/_summary/dictionary/
    <postings folder>/_summary/grams/        only if the index supports wildcard and fuzzy queries
    <documents folder>/_summary/sizes/
"""

import copy
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from pressvault.functions.text import TermFilter
from pressvault.operators.frames import aggregate
from pressvault.operators.index import (
    TEXT_FIELDS,
    Analyzer,
    Index,
    TermSelector,
    build_term_ngrams,
)
from pressvault.operators.skew import input_bytes
from pressvault.schemas import Columns, to_ddl
from pressvault.session import run_concurrently, parallelism
from pressvault.sources.tables import create_literal_df
from pressvault.store.buckets import BUCKET_FILE_NAME_PATTERN, Table
from pressvault.store.table_set import TableSet

_TERM_KEY_COLUMNS = {"field_name": "string", "term": "string"}
_FILE_LOCATION_COLUMNS = {"folder": "string", "bucket": "int", "file_name": "string"}
_DICTIONARY_COLUMNS = {
    **_TERM_KEY_COLUMNS,
    **_FILE_LOCATION_COLUMNS,
    "doc_count": "bigint",
    "total_count": "bigint",
    "max_tf": "int",
}
_NGRAM_COLUMNS = {**_TERM_KEY_COLUMNS, "gram": "string", "place": "int"}
_FILE_STATS_COLUMNS = {**_FILE_LOCATION_COLUMNS, "doc_count": "bigint"}
_BUCKET_ID_EXPR = f"int(regexp_extract({{}}, '{BUCKET_FILE_NAME_PATTERN}'))"

# Bytes of postings per range partition of a summary. One task sorts each partition, with up to one row per posting.
_ENTRY_BYTES_PER_RANGE = 32 << 20
# Keep Parquet pages small, since a page is the smallest unit that a lookup decodes.
_SMALL_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}


def _with_file_location(files_df: DataFrame, folder: str) -> DataFrame:
    return files_df.selectExpr(
        "*",
        f"'{folder.rpartition('/')[2]}' AS folder",
        f"{_BUCKET_ID_EXPR.format('file_name')} AS bucket",
    )


def write_sizes(documents: DataFrame, folder: str) -> None:
    """Write per-file document counts for a newly written folder, so that searches don't have to compute them."""
    counts_df = aggregate(
        documents.select("_metadata.file_name").groupBy("file_name"),
        doc_count="count(*)",
    )
    _with_file_location(counts_df, folder).coalesce(1).write.parquet(
        f"{folder}/_summary/sizes"
    )


def write_dictionary(entries: DataFrame, folder: str, with_grams: bool) -> None:
    """Write the term dictionary for a newly written postings folder. URLs and positions are not read."""
    spark = entries.sparkSession
    num_ranges = 1 + input_bytes(entries) // _ENTRY_BYTES_PER_RANGE

    def write_summary(name: str, rows: DataFrame, *sort_columns: str) -> None:
        # Range partitioning costs an extra pass and an extra shuffle, and too few partitions would leave cores idle.
        rows = (
            rows.repartitionByRange(num_ranges, *sort_columns)
            if num_ranges > parallelism(spark)
            else rows
        )
        rows.sortWithinPartitions(*sort_columns).write.options(
            **_SMALL_PARQUET_PAGE_OPTIONS
        ).parquet(f"{folder}/_summary/{name}")

    # File names are several times longer than terms, so aggregate on their hash and join the names back afterwards.
    file_rows = (
        {"file_name": path.rpartition("/")[2]} for path in entries.inputFiles()
    )
    files_df = create_literal_df(spark, {"file_name": "string"}, file_rows).withColumn(
        "file", xxhash64("file_name")
    )
    by_file = entries.selectExpr(
        *_TERM_KEY_COLUMNS, "tf", "xxhash64(_metadata.file_name) AS file"
    ).groupBy(*_TERM_KEY_COLUMNS, "file")
    term_stats_df = aggregate(
        by_file, doc_count="count(*)", total_count="sum(tf)", max_tf="max(tf)"
    )
    dictionary_df = term_stats_df.join(
        broadcast(_with_file_location(files_df, folder)), "file"
    ).drop("file")
    write_jobs = [
        partial(
            write_summary, "dictionary", dictionary_df, *_TERM_KEY_COLUMNS, "file_name"
        )
    ]
    if with_grams:
        ngrams_df = build_term_ngrams(entries.select(*_TERM_KEY_COLUMNS).distinct())
        write_jobs.append(
            partial(write_summary, "grams", ngrams_df, "field_name", "gram", "term")
        )
    run_concurrently(spark, *write_jobs)


def _filter_terms(
    rows: DataFrame,
    fields: Sequence[str],
    wanted: TermFilter | None = None,
    by: str = "term",
) -> DataFrame:
    rows = rows.where(col("field_name").isin(*fields))
    return rows if wanted is None else rows.where(wanted(col(by)))


class WrittenIndex(Index):
    """An index backed by the current snapshot of the documents and terms tables in a `TableSet`."""

    def __init__(
        self, tables: TableSet, documents: Table, terms: Table, analyzer: Analyzer
    ):
        super().__init__(tables.read(documents), analyzer, "url")
        self._tables = copy.copy(tables)
        self._documents = documents
        self._terms = terms
        self._entries = tables.read(terms, by_bucket=False)
        # A single-bucket index is too small for file pruning to be worth the dictionary lookup.
        self._is_narrow = tables.bucket_count == 1
        self._buckets: set[int] | None = None

    def _summary(self, table: Table, name: str, columns: Columns) -> DataFrame:
        """Read a table's summary files, excluding rows for buckets that have since been replaced."""
        if not (
            folders := [
                f"{folder}/_summary/{name}" for folder in self._tables.folders(table)
            ]
        ):
            return create_literal_df(self.spark, columns)
        rows = self.spark.read.schema(to_ddl(columns)).parquet(*folders)
        for folder, sizes in (
            self._tables.parts(table).items() if "bucket" in columns else ()
        ):
            if replaced_buckets := [
                bucket for bucket, size in sizes.items() if not size
            ]:
                rows = rows.where(
                    f"folder != '{folder}' OR bucket NOT IN ({', '.join(replaced_buckets)})"
                )
        return rows

    @cached_property
    def _terms_by_file(self) -> DataFrame:
        return self._summary(self._terms, "dictionary", _DICTIONARY_COLUMNS)

    @cached_property
    def size(self) -> int:
        """The total number of documents, summed from the precomputed per-file counts."""
        return sum(
            count
            for (count,) in self._summary(self._documents, "sizes", _FILE_STATS_COLUMNS)
            .select("doc_count")
            .collect()
        )

    def narrowed(self, select: TermSelector) -> "WrittenIndex":
        if self._is_narrow:
            return self
        # Safe to collect: there is at most one row per file, and the driver already holds the file listing.
        files = (
            select(partial(_filter_terms, self._terms_by_file))
            .select("file_name", "bucket")
            .distinct()
            .collect()
        )
        file_names_sql, buckets_sql = (
            ", ".join(map(repr, {file[column] for file in files})) or "NULL"
            for column in (0, 1)
        )
        pruned = copy.copy(self)
        pruned._entries, pruned._is_narrow = (
            self._entries.where(f"_metadata.file_name IN ({file_names_sql})"),
            True,
        )
        pruned._buckets = {file.bucket for file in files}
        if len(pruned._buckets) < self._tables.bucket_count:
            pruned.documents = self.documents.where(
                f"{_BUCKET_ID_EXPR.format('_metadata.file_name')} IN ({buckets_sql})"
            )
        return pruned

    def gathered(self, hits: DataFrame) -> DataFrame:
        return self._tables.layout(self._documents).gathered(hits, self._buckets)

    def entries(
        self, fields: Sequence[str] = TEXT_FIELDS, wanted: TermFilter | None = None
    ) -> DataFrame:
        """Return the matching postings. A full read uses a bucketed scan, so grouping by document needs no shuffle."""
        if wanted is None and not self._is_narrow:
            return _filter_terms(self._tables.read(self._terms), fields)
        index = (
            self
            if wanted is None
            else self.narrowed(lambda source: source(fields, wanted))
        )
        return _filter_terms(index._entries, fields, wanted)

    def dictionary(
        self, fields: Sequence[str] = TEXT_FIELDS, wanted: TermFilter | None = None
    ) -> DataFrame:
        by_term = _filter_terms(self._terms_by_file, fields, wanted).groupBy(
            *_TERM_KEY_COLUMNS
        )
        return aggregate(
            by_term,
            doc_count="sum(doc_count)",
            total_count="sum(total_count)",
            max_tf="max(max_tf)",
        )

    def grams(self, field_name: str, wanted: TermFilter | None = None) -> DataFrame:
        if not self.analyzer.spelling:
            return super().grams(field_name, wanted)
        ngrams_df = _filter_terms(
            self._summary(self._terms, "grams", _NGRAM_COLUMNS),
            [field_name],
            wanted,
            "gram",
        )
        return (
            ngrams_df.distinct()
            if len(self._tables.parts(self._terms)) > 1
            else ngrams_df
        )

    def with_frequencies(self, select: TermSelector) -> tuple[DataFrame, DataFrame]:
        """Return the selected postings and their term weights, using stored frequencies instead of recounting."""
        entries, _ = run_concurrently(
            self.spark, lambda: select(self.entries), lambda: self.size
        )
        return entries, self._weights(select(self.dictionary))
