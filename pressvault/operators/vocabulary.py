"""Term statistics for the archive: frequent terms, monthly trends and topic labels for search hits."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    expr,
    inline_outer,
    lit,
    when,
)

from pressvault.functions.fields import null_to_empty
from pressvault.functions.scoring import round_score
from pressvault.functions.text import (
    GAP,
    general_terms,
    terms_with_positions,
    remove_gaps,
    mask_words,
)
from pressvault.functions.times import format_utc_month
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.index import Analyzer, Index
from pressvault.operators.ranking import top_n_per_group
from pressvault.operators.skew import ensure_parallelism
from pressvault.schemas import ARRIVAL_COLUMNS
from pressvault.scratch import materialize, materialize_with_metric, temporary_tables

_LABELS_PER_PASS = 5


def remove_stop_words(
    documents: DataFrame, stop_words: Mapping[str, Collection[str]]
) -> DataFrame:
    """Tokenize `text` and remove the stop words for its `lang`, adding `terms`, `positions` and a `dropped` count."""
    masked_tokens = col("tokens")
    for language, words in stop_words.items():
        masked_tokens = when(
            col("lang") == language, mask_words("tokens", words)
        ).otherwise(masked_tokens)
    return (
        documents.withColumn("tokens", general_terms(null_to_empty("text")))
        .withColumns(
            {"kept": masked_tokens, "before": array_size(remove_gaps("tokens"))}
        )
        .withColumn("kept", terms_with_positions("kept"))
        .selectExpr(
            *documents.columns,
            "kept.term AS terms",
            "kept.pos AS positions",
            "before - array_size(kept) AS dropped",
        )
    )


def frequent_terms(
    captures: DataFrame, stop_words: Collection[str], min_share: float = 0.001
) -> DataFrame:
    """Return the terms that account for at least `min_share` of all words in the deduplicated captures' articles.

    Most captures repeat an article body, so each body is tokenized once and weighted by its capture count. This makes
    exact counts as cheap as an approximate sketch.
    """
    deduplicated = (
        captures.where("article_body IS NOT NULL")
        .select(*ARRIVAL_COLUMNS, "article_body")
        .distinct()
    )
    body_counts = ensure_parallelism(deduplicated.groupBy("article_body").count())
    tokens = body_counts.select(
        "count", explode(remove_gaps(general_terms("article_body"))).alias("term")
    )
    counts, total = materialize_with_metric(
        aggregate(tokens.groupBy("term"), occurrences="sum(count)"), "sum(occurrences)"
    )
    frequent = counts.where(col("occurrences") / total >= min_share)
    return frequent.withColumn("is_stop_word", col("term").isin(sorted(stop_words)))


def trending_terms(
    records: DataFrame, analyzer: Analyzer, per_month: int = 10
) -> DataFrame:
    """Return the terms most overrepresented in each publication month's articles, relative to all articles."""
    articles = ensure_parallelism(
        records.select("date_published", "article_body").dropna()
    )
    # Append the empty term to every article as a sentinel, so the same aggregation yields the article totals.
    terms = array_append(analyzer.distinct_terms("article_body", "article_body"), GAP)
    with_month = articles.withColumn("pub_month", format_utc_month("date_published"))
    counts = aggregate(
        with_month.select("pub_month", explode(terms).alias("term")).groupBy(
            "pub_month", "term"
        ),
        article_count="count(*)",
    )
    counts, total_articles = materialize_with_metric(
        counts, f"coalesce(sum(if(term = '{GAP}', article_count, 0)), 0)"
    )
    monthly_totals = counts.where(f"term = '{GAP}'").selectExpr(
        "pub_month", "article_count AS month_articles"
    )
    # Each window partition and the broadcast table stay small: at most one row per month.
    scored = (
        counts.selectExpr(
            "*",
            f"try_divide(sum(article_count) OVER (PARTITION BY term), {total_articles}) AS overall",
        )
        .where("article_count >= 2")
        .join(broadcast(monthly_totals), "pub_month")
        .withColumn("share", expr("article_count / month_articles"))
        .where("share > overall")
        .withColumn("score", expr("article_count * ln(share / overall)"))
    )
    ranked = top_n_per_group(
        scored, "pub_month", [round_score(col("score")).desc(), "term"], per_month
    )
    return ranked.select("pub_month", "place", "term", "article_count", "score")


def _select_labels(
    hit_terms: DataFrame, hit_count: int, excluded: Collection[str], max_labels: int
) -> list[str]:
    """Greedily select labels in batches, ranked by TF-IDF weight over the hits that no label covers yet.

    Term frequency indicates a hit's topic, but is capped at three so that a few very long articles cannot dominate.
    """
    uncovered_weight_sql = "sum(if(is_covered, 0, power(least(tf, 3), 2)))"
    labels: list[str] = []
    while len(labels) < max_labels:
        is_covered = exists("terms", lambda entry: entry.term.isin(labels))
        term_frequencies = hit_terms.withColumn("is_covered", is_covered).select(
            "is_covered", inline_outer("terms")
        )
        top_terms = (
            aggregate(
                term_frequencies.groupBy("term"),
                hits="count(*)",
                open_weight=uncovered_weight_sql,
            )
            .where(f"hits >= 2 AND 2 * hits <= {hit_count} AND open_weight > 0")
            .where(~col("term").isin(*excluded, GAP))
            .orderBy(
                expr(f"open_weight * power(ln({hit_count} / hits), 2)").desc(), "term"
            )
            .take(min(_LABELS_PER_PASS, max_labels - len(labels)))
        )
        if not top_terms:
            break
        labels += [row.term for row in top_terms]
    return labels


def label_hits(
    index: Index, hits: DataFrame, excluded: Collection[str] = (), max_labels: int = 20
) -> DataFrame:
    """Cluster search hits into topics, each labelled with a term from the hits' headlines and article bodies.

    A label must occur in at least two hits and at most half of them. Each hit is assigned the label it contains most
    often, or null if it contains none. Pass the query terms as `excluded`. Returns the index key, `topic_label` and
    `topic_size`.
    """
    with temporary_tables(index.spark) as keep:
        keys, hit_count = materialize_with_metric(
            hits.select(index.key), "count(*)", keep
        )
        entries = index.entries(["headline", "article_body"]).join(
            keys, index.key, "left_semi"
        )
        # The union with the keys adds a null term to each hit, so hits without any terms are retained.
        term_frequencies = aggregate(
            union_all([entries, keys])
            .repartition(index.key)
            .groupBy(index.key, "term"),
            tf="sum(tf)",
        )
        hit_terms = keep(
            aggregate(
                term_frequencies.groupBy(index.key),
                terms="collect_list(nvl2(term, struct(tf, term), NULL))",
            )
        )
        labels = _select_labels(hit_terms, hit_count, excluded, max_labels)
        label = array_max(F.filter("terms", lambda entry: entry.term.isin(labels))).term
        labelled = materialize(
            hit_terms.select(index.key, coalesce(label, lit(GAP)).alias("topic_label"))
        )
    topic_sizes = aggregate(labelled.groupBy("topic_label"), topic_size="count(*)")
    # Safe to broadcast: one row per label, plus one for the unlabelled hits.
    return labelled.join(broadcast(topic_sizes), "topic_label").selectExpr(
        index.key, f"nullif(topic_label, '{GAP}') AS topic_label", "topic_size"
    )
