"""Search result sorting, pagination, hit counts, facets and display fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, expr

from pressvault.functions.fields import (
    first_breadcrumb,
    last_breadcrumb,
    null_to_empty,
    site,
    size_label,
)
from pressvault.functions.scoring import round_score
from pressvault.functions.times import format_utc_month
from pressvault.operators.forms import Forms, match_forms
from pressvault.operators.frames import aggregate
from pressvault.operators.index import Index
from pressvault.operators.ranking import MAX_TOP_ROWS, with_row_numbers, top_n_per_group
from pressvault.scratch import Materializer, materialize, temporary_tables

# Number of hits per result page, and maximum number of page links per search.
PAGE_SIZE = 10
MAX_PAGES = 20

# Ascending sort key for each sort order. Bitwise NOT reverses the order without the overflow risk of negation.
SORT_KEYS = {
    "size asc": "size_bytes",
    "size desc": "~size_bytes",
    "postings desc": "~coalesce(postings, 0L)",
}


def _with_sort_keys(hits: DataFrame) -> tuple[DataFrame, list[Column | str]]:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {key}" for name, key in SORT_KEYS.items()
    )
    keyed = hits.withColumn("sort_key", expr(f"CASE sort_by {when_clauses} END"))
    keyed = keyed.withColumn(
        "relevance", round_score(expr("nvl2(sort_key, NULL, score)"))
    )
    return keyed, ["sort_key", desc("relevance"), "url"]


def _with_hit_number(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("hit_no", expr("place - 1L")).drop(
        "place", "sort_key", "relevance"
    )


def sort_hits(hits: DataFrame, materializer: Materializer = materialize) -> DataFrame:
    """Assign each scored hit a `hit_no` in its form's `sort_by` order, or by relevance. Ties are broken by URL."""
    keyed, order_by = _with_sort_keys(hits)
    return _with_hit_number(with_row_numbers(keyed, "form_id", order_by, materializer))


def paginate_hits(
    hits: DataFrame, forms: Forms, materializer: Materializer = materialize
) -> DataFrame:
    """Return the page of sorted hits starting at each form's `first_hit`. Only deep pagination needs a full sort."""
    keyed, order_by = _with_sort_keys(hits)
    is_shallow = f"first_hit + {PAGE_SIZE} <= {MAX_TOP_ROWS}"
    depth = forms.last_first_hit() + PAGE_SIZE
    ranked = _with_hit_number(
        top_n_per_group(
            keyed.where(is_shallow), "form_id", order_by, min(depth, MAX_TOP_ROWS)
        )
    )
    if depth > MAX_TOP_ROWS:
        ranked = ranked.unionByName(
            sort_hits(hits.where(f"NOT {is_shallow}"), materializer)
        )
    return ranked.where(f"hit_no >= first_hit AND hit_no < first_hit + {PAGE_SIZE}")


def get_top_hits(hits: DataFrame, key: str) -> DataFrame:
    """Return each form's first page of hits, ordered by relevance, URL and then `key`, as URLs may not be unique."""
    order_by = [round_score(col("score")).desc(), "url", key]
    return _with_hit_number(top_n_per_group(hits, "form_id", order_by, PAGE_SIZE))


def compute_sort_positions(documents: DataFrame) -> DataFrame:
    """Return each document's 0-based global position per sort order: `by_size_asc`, `by_size_desc`, `by_postings`."""
    position_cols = ("by_size_asc", "by_size_desc", "by_postings")
    columns = ["url", "size_bytes", "postings"]
    keyed = documents.selectExpr(
        *columns,
        f"posexplode(array({', '.join(SORT_KEYS.values())})) AS (order_no, sort_key)",
    )
    position_aggs = {
        name: f"max(if(order_no = {i}, place - 1, NULL))"
        for i, name in enumerate(position_cols)
    }
    return aggregate(
        with_row_numbers(keyed, "order_no", ["sort_key", "url"]).groupBy(*columns),
        **position_aggs,
    )


def title() -> Column:
    return expr("coalesce(nullif(headline, ''), url)")


def display_fields() -> dict[str, Column]:
    """Return the columns displayed for each document in a result list."""
    return {
        "title": title(),
        "section": null_to_empty(last_breadcrumb("category")),
        "author": null_to_empty("author"),
        "size_label": size_label(col("size_bytes")),
    }


def _get_scored_hits(index: Index, forms: Forms) -> DataFrame:
    columns = ["url", "headline", "category", "author", "size_bytes", "postings"]
    return match_forms(index, forms, scored=True).select(
        "form_id", "sort_by", "first_hit", "score", *columns
    )


def _format_hits(page: DataFrame) -> DataFrame:
    fields = display_fields()
    return page.withColumns(fields).select("form_id", "hit_no", "url", *fields)


def build_result_pages(index: Index, forms: Forms) -> DataFrame:
    """Match, rank, paginate and format hits, returning one result page per form."""
    return _format_hits(paginate_hits(_get_scored_hits(index, forms), forms))


def answers(
    index: Index, forms: Forms, materializer: Materializer = materialize
) -> DataFrame:
    """Return each form's `hit_count`, `message`, `page_starts`, `current_page` and `hits`, matching only once."""
    with temporary_tables(index.spark) as materialize_temp:
        hits = materialize_temp(_get_scored_hits(index, forms))
        counts = _count_hits_per_form(hits, forms)
        page = _format_hits(paginate_hits(hits, forms, materialize_temp))
        page_hits = aggregate(
            page.groupBy("form_id"),
            hits="sort_array(collect_list(struct(* EXCEPT (form_id))))",
        )
        links = aggregate(
            build_page_links(counts).groupBy("form_id"),
            page_starts="sort_array(collect_list(page_start))",
            current_page="max(page_no) FILTER (WHERE is_current)",
        )
        results = counts.join(links, "form_id", "left").join(
            page_hits, "form_id", "left"
        )
        results = results.withColumns(
            {name: coalesce(name, array()) for name in ("page_starts", "hits")}
        )
        return materializer(results.drop("first_hit"))


def hit_counts(index: Index, forms: Forms) -> DataFrame:
    """Return each form's `first_hit`, `hit_count` and result count `message`."""
    return _count_hits_per_form(match_forms(index, forms), forms)


def _count_hits_per_form(hits: DataFrame, forms: Forms) -> DataFrame:
    counts = hits.groupBy("form_id").count()
    return (
        forms.rows.join(counts, "form_id", "left")
        .selectExpr("form_id", "first_hit", "coalesce(count, 0) AS hit_count")
        .withColumn(
            "message",
            expr(
                "concat(hit_count, if(hit_count = 1, ' result found', ' results found'))"
            ),
        )
    )


def build_page_links(counts: DataFrame) -> DataFrame:
    """Build pagination links from `hit_counts` output. A search that fits on one page has no links."""
    return (
        counts.where(f"hit_count > {PAGE_SIZE}")
        .selectExpr(
            "*",
            f"explode(sequence(1, int(least(ceil(hit_count / {PAGE_SIZE}), {MAX_PAGES})))) AS page_no",
        )
        .withColumn("page_start", expr(f"(page_no - 1) * {PAGE_SIZE}"))
        .selectExpr(
            "form_id", "page_no", "page_start", "page_start = first_hit AS is_current"
        )
    )


def facet_counts(index: Index, forms: Forms) -> DataFrame:
    """Count each form's hits by host, by section and by publication month."""
    facets = {
        "host": site("url"),
        "section": first_breadcrumb("category"),
        "month": format_utc_month("date_published"),
    }
    faceted_index = index.with_columns(
        {name: null_to_empty(value) for name, value in facets.items()}
    )
    facet_values = match_forms(faceted_index, forms).unpivot(
        "form_id", list(facets), "facet", "facet_value"
    )
    return aggregate(
        facet_values.groupBy("form_id", "facet", "facet_value"), hit_count="count(*)"
    )
