"""Command-line interface. Results are printed as one JSON object per line."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from pressvault.operators import results, spelling
from pressvault.operators.boolean import Query, Term
from pressvault.operators.forms import match_forms, build_single_form
from pressvault.operators.index import Analyzer
from pressvault.operators.scraping import NewspaperLayouts
from pressvault.operators.site_rules import SiteRules
from pressvault.plans import (
    catalog,
    export,
    indexing,
    ingest,
    preservation,
    records,
    requests,
)
from pressvault.plans.monthly import run_monthly
from pressvault.schemas import INPUT_TABLES, RECORD_FIELDS, SEARCH_FORM_COLUMNS, to_ddl
from pressvault.scratch import temporary_tables
from pressvault.session import get_session
from pressvault.sources.archives import list_archives
from pressvault.sources.tables import create_literal_df
from pressvault.store.pages import DEFAULT_INDEX, RUNS, PageStore
from pressvault.streaming.archives import start_ingest_stream


def _print_json_lines(df: DataFrame) -> None:
    for (line,) in df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _build_analyzer(args: Namespace) -> Analyzer:
    if args.stop_words:
        stop_words = Path(args.stop_words).read_text(encoding="utf-8").split()
    else:
        stop_words = StopWordsRemover.loadDefaultStopWords("german")
    return Analyzer(
        frozenset(word.lower() for word in stop_words),
        args.binary_documents,
        args.spelling,
    )


def _read_input_table(table_name: str, path: str) -> DataFrame:
    return get_session().read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(path)


def _build_ingest_options(args: Namespace) -> ingest.IngestOptions:
    layouts = NewspaperLayouts(
        args.gazette_host, args.article_type, args.breadcrumb_type, args.time_zone
    )
    site_rules = (
        SiteRules(_read_input_table("site_rules", args.site_rules))
        if args.site_rules
        else None
    )
    return ingest.IngestOptions(
        layouts, args.strict, args.lenient, site_rules, not args.defer_indexes
    )


def _urls(args: Namespace) -> DataFrame:
    if args.url_table:
        return get_session().read.parquet(args.url_table).select("url")
    return create_literal_df(
        get_session(), {"url": "string"}, ({"url": url} for url in args.url)
    )


def _ingest(store: PageStore, args: Namespace) -> None:
    """Ingest all archives under a directory."""
    ingest.ingest_folder(
        store.spark,
        args.archives,
        store.root,
        _build_analyzer(args),
        _build_ingest_options(args),
    )


def _monthly(store: PageStore, args: Namespace) -> None:
    """Rotate the previous crawl out of staging, then stage and ingest a new one."""
    store = ingest.open_store(store.spark, store.root, _build_analyzer(args))
    run_monthly(
        store, args.archives, args.staging, args.batch_id, _build_ingest_options(args)
    )


def _watch(store: PageStore, args: Namespace) -> None:
    """Ingest archives as they arrive in a directory."""
    store = ingest.open_store(store.spark, store.root, _build_analyzer(args))
    start_ingest_stream(
        store, args.archives, _build_ingest_options(args), args.every
    ).awaitTermination()


def _import(store: PageStore, args: Namespace) -> None:
    """Initialize a store from a Parquet table of page versions."""
    ingest.import_store(
        store.spark,
        store.root,
        _read_input_table("stored_versions", args.versions),
        _build_analyzer(args),
    )


def _index(store: PageStore, args: Namespace) -> None:
    """Build or rebuild an index."""
    indexing.build_index(store, args.index, _build_analyzer(args))


def _drop_index(store: PageStore, args: Namespace) -> None:
    """Drop an index."""
    indexing.drop_index(store, args.index)


def _repair_index(store: PageStore, args: Namespace) -> None:
    """Reconcile an index with the store and print the page count per finding."""
    _print_json_lines(
        indexing.repair_index(store, args.findings, args.index)
        .groupBy("finding")
        .count()
        .orderBy("finding")
    )


def _suggest(store: PageStore, args: Namespace) -> None:
    """Print each word's document frequency and a more frequent spelling suggestion."""
    form_df = create_literal_df(
        store.spark, SEARCH_FORM_COLUMNS, [{"form_id": 1, "word": args.word}]
    )
    _print_json_lines(
        spelling.suggest_spellings(store.index(args.index), form_df)
        .drop("form_id")
        .orderBy("term")
    )


def _unindex(store: PageStore, args: Namespace) -> None:
    """Remove pages from an index without deleting them from the store."""
    query = Query() if args.all else Query(should=[Term(*term) for term in args.term])
    records.delete_by_query(store, query, args.index)


def _search(store: PageStore, args: Namespace) -> None:
    """Print the hit count and pagination links followed by one page of hits, or export all hits."""
    index = store.index(args.index)
    synonyms_df = (
        _read_input_table("synonym_groups", args.synonyms) if args.synonyms else None
    )
    form_df = build_single_form(
        index,
        synonyms_df,
        **{
            name: value
            for name, value in vars(args).items()
            if name in SEARCH_FORM_COLUMNS
        },
    )
    with temporary_tables(store.spark) as materialize:
        if args.export_to:
            urls_df = materialize(match_forms(index, form_df).select("url"))
            export.export_collection(
                export.fetch_with_bodies(store, urls_df, materialize), args.export_to
            )
        else:
            results_df = results.answers(index, form_df, materialize)
            _print_json_lines(results_df.drop("form_id", "hits"))
            _print_json_lines(results_df.selectExpr("inline(hits)"))


def _get(store: PageStore, args: Namespace) -> None:
    """Print current records."""
    _print_json_lines(
        store.records(_urls(args)).select(
            "url", "version_no", *(args.field or RECORD_FIELDS)
        )
    )


def _export(store: PageStore, args: Namespace) -> None:
    """Export page bodies to files and list the files written."""
    with temporary_tables(store.spark) as materialize:
        if args.as_of:
            pages_df = export.fetch_as_of(
                store,
                _urls(args),
                args.as_of.replace(tzinfo=args.as_of.tzinfo or UTC),
                materialize,
            )
        else:
            pages_df = export.fetch_with_bodies(store, _urls(args), materialize)
        _print_json_lines(
            export.export_bodies(
                pages_df.select("url", "version_no", "content_type", "body"),
                args.to,
                materialize,
            )
        )


def _requests(store: PageStore, args: Namespace) -> None:
    """Apply a table of fetch and delete requests in chronological order and print the count per outcome."""
    responses_df = requests.apply_requests(
        store, _read_input_table("record_requests", args.requests), args.to
    )
    _print_json_lines(responses_df.groupBy("outcome").count().orderBy("outcome"))


def _export_archives(store: PageStore, args: Namespace) -> None:
    """Export all versions as WARC files with a manifest."""
    preservation.export_archives(store, args.to)


def _catalog(args: Namespace) -> None:
    """Write a catalog with the location of each response in the archives under a directory."""
    catalog.write_catalog(
        list_archives(get_session(), args.archives, plain_too=True), args.catalog
    )


def _fetch(args: Namespace) -> None:
    """Write the raw records of all captures of the given URLs to a Parquet table."""
    catalog.fetch_captures(
        get_session().read.parquet(args.catalog), _urls(args)
    ).write.parquet(args.to)


def _delete(store: PageStore, args: Namespace) -> None:
    """Delete pages from the store and its indexes."""
    records.delete_records(store, _urls(args))


def _compact(store: PageStore, _: Namespace) -> None:
    """Compact the tables by dropping superseded and deleted rows, and print their size before and after."""
    print(json.dumps(records.compact(store)._asdict()))


def _status(store: PageStore, _: Namespace) -> None:
    """Print the indexes, unused directories and metrics for each ingest run."""
    print(
        json.dumps(
            {
                "indexes": sorted(store.analyzers()),
                "unused_folders": store.unused_folders(),
            }
        )
    )
    _print_json_lines(store.read(RUNS).orderBy("batch_id"))


def _add_analysis_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        metavar="FILE",
        help="German stop words for a new index (default: Spark's)",
    )
    parser.add_argument(
        "--binary-documents",
        action="store_true",
        help="a new index reads PDF and office files too",
    )
    parser.add_argument(
        "--spelling",
        action="store_true",
        help="a new index stores trigrams for inexact searches",
    )


def _add_ingest_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--archives", required=True, help="folder of WARC files")
    parser.add_argument(
        "--strict", action="store_true", help="fail on what would be quarantined"
    )
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="also scrape HTML with a sloppy content type",
    )
    parser.add_argument(
        "--site-rules",
        metavar="TABLE",
        help="scrape by these rules, not by the built-in layouts",
    )
    parser.add_argument(
        "--defer-indexes",
        action="store_true",
        help="leave the indexes to a later repair-index",
    )
    for name, default in vars(NewspaperLayouts()).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=f"default: {default}"
        )


def _add_index_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--index",
        default=DEFAULT_INDEX,
        help=f"name of the index (default: {DEFAULT_INDEX})",
    )


def _add_catalog_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--catalog", required=True, help="location of the catalogue")


def _add_url_arguments(parser: ArgumentParser) -> None:
    url_group = parser.add_mutually_exclusive_group(required=True)
    url_group.add_argument("--url", action="append", help="may be repeated")
    url_group.add_argument("--url-table", help="Parquet table with a url column")


def _add_search_form_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--word", help="words that the page text must have")
    parser.add_argument("--headline", help="phrase that the headline must have")
    parser.add_argument(
        "--site",
        dest="sites",
        action="append",
        help="end of a host name; may be repeated",
    )
    parser.add_argument(
        "--from",
        dest="date_from",
        metavar="YYYY-MM-DD",
        help="first day of publication",
    )
    parser.add_argument(
        "--to", dest="date_to", metavar="YYYY-MM-DD", help="last day of publication"
    )
    parser.add_argument(
        "--sort-by", choices=list(results.SORT_KEYS), help="default: relevance"
    )
    parser.add_argument(
        "--first-hit", type=int, default=0, help="offset of the page, from 0"
    )
    parser.add_argument(
        "--synonyms",
        metavar="TABLE",
        help="widen the words by these groups of synonyms",
    )
    parser.add_argument(
        "--export-to", metavar="FOLDER", help="write all hits as files with a manifest"
    )


def _build_parser() -> ArgumentParser:
    root_parser = ArgumentParser(
        prog="pressvault",
        description="Turn web crawls into versioned, searchable tables.",
    )
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *argument_groups: Callable,
        creates_store: bool = False,
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler, creates_store=creates_store)
        if _add_catalog_argument not in argument_groups:
            parser.add_argument(
                "--store", required=True, help="location of the page store"
            )
        for add_arguments in argument_groups:
            add_arguments(parser)
        return parser

    add_command(
        "ingest",
        _ingest,
        _add_ingest_arguments,
        _add_analysis_arguments,
        creates_store=True,
    )
    monthly_parser = add_command(
        "monthly",
        _monthly,
        _add_ingest_arguments,
        _add_analysis_arguments,
        creates_store=True,
    )
    monthly_parser.add_argument(
        "--staging",
        required=True,
        help="folder for the incoming and processed archives",
    )
    monthly_parser.add_argument(
        "--batch-id", required=True, type=int, help="number of the crawl"
    )
    watch_parser = add_command(
        "watch",
        _watch,
        _add_ingest_arguments,
        _add_analysis_arguments,
        creates_store=True,
    )
    watch_parser.add_argument(
        "--every",
        help="interval such as '10 minutes' (default: catch up once and stop)",
    )
    add_command(
        "import", _import, _add_analysis_arguments, creates_store=True
    ).add_argument("--versions", required=True)
    add_command("index", _index, _add_index_argument, _add_analysis_arguments)
    add_command("drop-index", _drop_index, _add_index_argument)
    add_command("repair-index", _repair_index, _add_index_argument).add_argument(
        "--findings", required=True, metavar="TABLE"
    )
    add_command("suggest", _suggest, _add_index_argument).add_argument(
        "--word", required=True
    )
    unindex_parser = add_command("unindex", _unindex, _add_index_argument)
    scope_group = unindex_parser.add_mutually_exclusive_group(required=True)
    scope_group.add_argument("--all", action="store_true", help="empty the index")
    scope_group.add_argument(
        "--term",
        nargs=2,
        action="append",
        metavar=("FIELD", "WORD"),
        help="may be repeated",
    )
    add_command("search", _search, _add_index_argument, _add_search_form_arguments)
    add_command("get", _get, _add_url_arguments).add_argument(
        "--field", action="append", choices=list(RECORD_FIELDS)
    )
    export_parser = add_command("export", _export, _add_url_arguments)
    export_parser.add_argument("--to", required=True, metavar="FOLDER")
    export_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="in UTC unless it names a zone",
    )
    requests_parser = add_command("requests", _requests)
    requests_parser.add_argument("--requests", required=True, metavar="TABLE")
    requests_parser.add_argument(
        "--to",
        required=True,
        metavar="FOLDER",
        help="for the answers and the requested bodies",
    )
    add_command("export-archives", _export_archives).add_argument(
        "--to", required=True, metavar="FOLDER"
    )
    add_command("catalog", _catalog, _add_catalog_argument).add_argument(
        "--archives", required=True, metavar="FOLDER"
    )
    add_command(
        "fetch", _fetch, _add_catalog_argument, _add_url_arguments
    ).add_argument("--to", required=True, metavar="TABLE")
    add_command("delete", _delete, _add_url_arguments)
    add_command("compact", _compact)
    add_command("status", _status)
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "store" not in args:
        args.run(args)
        return
    store = PageStore(get_session(), args.store)
    if store.is_new() and not args.creates_store:
        parser.error(f"there is no store at {store.root}")
    args.run(store, args)
