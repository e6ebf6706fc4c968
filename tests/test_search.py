import pytest

from pressvault.operators import inexact, results
from pressvault.operators.boolean import Query, Range, Term, run_queries
from pressvault.operators.forms import Forms, match_forms, build_single_form
from pressvault.operators.index import Analyzer, ScannedIndex
from pressvault.plans import ingest, records
from pressvault.queries.history import search_history
from pressvault.queries.inputs import create_imported_store
from pressvault.schemas import RECORD_COLUMNS, SEARCH_FORM_COLUMNS
from pressvault.sources.tables import create_literal_df, read_table
from pressvault.store.pages import with_bodies
from tests.samples import write_tables
from tests.support import assert_same_tables, collect_sorted_tuples, utc


def create_scanned_index(spark, **columns):
    rows = [
        {"url": f"{n:04d}", **dict(zip(columns, values))}
        for n, values in enumerate(zip(*columns.values()))
    ]
    return ScannedIndex(
        create_literal_df(spark, {**RECORD_COLUMNS, "body_text": "string"}, rows),
        Analyzer(frozenset({"aus"})),
    )


def hits(index, **form_fields):
    return [
        int(url)
        for (url,) in collect_sorted_tuples(
            match_forms(index, build_single_form(index, **form_fields)), "url"
        )
    ]


def test_single_term_scores(spark):
    index = create_scanned_index(
        spark, body_text=["w a b c", "w w a b", "w" + " a" * 15, "a", None]
    )
    scores = dict(
        collect_sorted_tuples(
            match_forms(index, build_single_form(index, word="W"), scored=True),
            "url",
            "score",
        )
    )
    assert scores == pytest.approx(
        {"0000": 0.611572, "0001": 0.864893, "0002": 0.305786}, abs=1e-6
    )


def test_stop_word_in_phrase_matches_any_single_token(spark):
    index = create_scanned_index(
        spark,
        headline=["Helme aus Aragonien", "Helme Aragonien", "Helm in Aragonien", None],
    )
    assert hits(index, headline="aus Helm aus Aragonien") == [0, 2]
    assert hits(index, headline="Helme Aragonien") == [1]


def test_date_to_is_inclusive_up_to_last_whole_second(spark):
    timestamps = [
        utc(2014, 7, 11, 23, 59, 59),
        utc(2014, 7, 11, 23, 59, 59, 1),
        utc(2014, 7, 12),
        None,
        utc(1901, 1, 1),
    ]
    assert hits(
        create_scanned_index(spark, date_published=timestamps), date_to="2014-07-11"
    ) == [0, 4]


def test_search_text_is_not_parsed_as_query_syntax(spark):
    assert (
        hits(
            create_scanned_index(spark, body_text=["a or b", "a", "b"]),
            word='a" OR b* ${x}',
        )
        == []
    )


def test_deep_pagination_is_exact(spark):
    index = create_scanned_index(spark, size_bytes=[n // 2 for n in range(1500)])
    offsets = [0, 990, 995, 1495]
    form_rows = [
        {"form_id": offset, "first_hit": offset, "sort_by": "size asc"}
        for offset in offsets
    ]
    pages_df = results.build_result_pages(
        index,
        Forms(create_literal_df(spark, SEARCH_FORM_COLUMNS, form_rows), index.analyzer),
    )
    expected = [
        (offset, n, f"{n:04d}")
        for offset in offsets
        for n in range(offset, min(offset + 10, 1500))
    ]
    assert collect_sorted_tuples(pages_df, "form_id", "hit_no", "url") == expected


def test_pagination_links(spark):
    counts_df = spark.sql(
        "SELECT id AS form_id, id AS hit_count, 10 AS first_hit FROM VALUES 10, 11, 201 AS t(id)"
    )
    links_df = results.build_page_links(counts_df)
    assert collect_sorted_tuples(
        links_df.groupBy("form_id").count(), "form_id", "count"
    ) == [(11, 2), (201, 20)]


def test_boolean_clause_semantics(spark):
    index = create_scanned_index(
        spark, body_text=["a b", "a", "b", None], size_bytes=[1, 2, 3, None]
    )
    a, b = Term("body", "a"), Term("body", "b")
    queries = {
        "all": Query(),
        "and": Query(must=[a, b]),
        "not": Query(must_not=[a]),
        "optional": Query(must=[a], should=[b]),
        "range": Query(
            should=[a, Range("size_bytes", low=3)],
            must_not=[Range("size_bytes", high=1)],
        ),
        "stop word": Query(must=[Term("headline", "aus")]),
    }
    rows = collect_sorted_tuples(
        run_queries(index, queries, scored=True), "search_name", "url", "score"
    )
    scores = {(name, int(url)): score for name, url, score in rows}
    hits_by_query = {
        name: [url for search_name, url in scores if search_name == name]
        for name in queries
    }
    assert hits_by_query == {
        "all": [0, 1, 2, 3],
        "and": [0],
        "not": [2, 3],
        "optional": [0, 1],
        "range": [1, 2],
        "stop word": [],
    }
    assert scores["all", 3] == 1
    assert scores["optional", 0] > scores["optional", 1]


def test_range_only_query_scores_one(spark):
    hits_df = run_queries(
        create_scanned_index(spark, size_bytes=[1, 2]),
        {"large": Query(must=[Range("size_bytes", 2)])},
        scored=True,
    )
    assert collect_sorted_tuples(hits_df, "url", "score") == [("0001", 1.0)]


@pytest.mark.parametrize("clause", [Term("body", "two words"), Term("size", "1")])
def test_invalid_clauses_are_rejected(spark, clause):
    with pytest.raises(ValueError):
        run_queries(create_scanned_index(spark), {"search": Query(must=[clause])})


def test_non_wildcard_characters_match_literally(spark):
    index = create_scanned_index(spark, body_text=["a_b", "axb", "a𝐱b"])
    matches = collect_sorted_tuples(
        inexact.wildcard_matches(index, ["A_*", "a?b", "a%"]), "pattern", "url"
    )
    assert matches == [
        ("A_*", "0000"),
        ("a?b", "0000"),
        ("a?b", "0001"),
        ("a?b", "0002"),
    ]


def test_proximity_search_with_highly_repeated_term(spark):
    index = create_scanned_index(spark, body_text=["wahl " * 100_000])
    assert collect_sorted_tuples(
        inexact.proximity_matches(index, ["wahl wahl"], 3), "pair_count", "min_gap"
    ) == [(399_990, 0)]


def test_search_history_is_empty_for_stop_word(spark, tmp_path):
    stored_versions = [
        {
            "url": "a",
            "version_no": 1,
            "capture_ts": utc(2014, 1, 1),
            "article_body": "Stadt",
        }
    ]
    tables = {
        "stored_versions": stored_versions,
        "word_lists": [{"list_name": "stop_de", "word": "Stadt"}],
    }
    assert search_history(spark, write_tables(tmp_path, tables)).isEmpty()


@pytest.fixture(scope="module")
def changed_store(spark, odd_dir):
    """Return a store after an update and a delete, with the superseded rows still in its data files."""
    store = create_imported_store(spark, odd_dir)
    ingest.ingest_records(store, read_table(spark, odd_dir, "warc_records"))
    records.delete_records(
        store, read_table(spark, odd_dir, "record_requests").where("verb = 'delete'")
    )
    return store


@pytest.mark.parametrize(
    "kind", ["forms", "boolean", "wildcard", "fuzzy", "proximity", "synonyms"]
)
def test_persisted_index_matches_full_scan(spark, odd_dir, changed_store, kind):
    forms = read_table(spark, odd_dir, "search_forms")
    synonym_groups = read_table(spark, odd_dir, "synonym_groups")
    query = Query(
        should=[Term("body", "Haus", boost=2), Term("headline", "Wasser")],
        must_not=[Term("body", "hals")],
    )
    search = {
        "forms": lambda index: match_forms(
            index, Forms(forms, index.analyzer), True
        ).select("form_id", "url", "score"),
        "boolean": lambda index: run_queries(index, {"search": query}, scored=True),
        "wildcard": lambda index: inexact.wildcard_matches(index, ["stadt*", "h?us"]),
        "fuzzy": lambda index: inexact.fuzzy_matches(index, {"haus": 1}),
        "proximity": lambda index: inexact.proximity_matches(
            index, ["streit wasser", "stadt haus"], 10
        ),
        "synonyms": lambda index: inexact.synonym_matches(index, forms, synonym_groups),
    }[kind]
    persisted_index = changed_store.index()
    scanned_index = ScannedIndex(
        with_bodies(changed_store.records(), changed_store.bodies()),
        persisted_index.analyzer,
    )
    assert not search(persisted_index).isEmpty()
    assert_same_tables(search(persisted_index), search(scanned_index))
