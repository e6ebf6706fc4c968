"""Models trained on the archive: topic clustering, section classification and page change prediction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log1p,
)

from pressvault.functions.fields import first_breadcrumb, null_to_empty
from pressvault.functions.text import GAP, remove_gaps
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.index import Analyzer
from pressvault.operators.ranking import top_n_per_group
from pressvault.operators.skew import HotKeys, skew_aware_join, ensure_parallelism
from pressvault.operators.versions import Timeline, get_latest_versions
from pressvault.scratch import materialize, materialize_with_metric, temporary_tables
from pressvault.sources.tables import collect_crawl_ids

# Every task holds a copy of the topic model, so terms are hashed into a fixed number of features to bound its size.
_TOPIC_DIMENSIONS = 1 << 17

_CHANGE_FEATURES = (
    "ln(1 + stored_versions)",
    "ln(1 + captures)",
    "ln(1 + changes)",
    "ln(1 + crawls)",
    "(changed_crawls + 0.5D) / (compared_crawls + 1)",
    "ln((captures + 1) / (crawls + 1))",
    "double(has_article)",
    "double(is_html)",
)


def article_terms(records: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Tokenize articles into `url`, nullable `section`, `terms` and `headline_terms`, dropping any without `terms`."""
    articles = ensure_parallelism(
        records.select("url", "category", "headline", "article_body").where(
            "article_body != ''"
        )
    )
    analyzed = articles.select(
        "url",
        first_breadcrumb(expr("nullif(category, '')")).alias("section"),
        remove_gaps(analyzer.terms("article_body", "article_body")).alias("terms"),
        remove_gaps(analyzer.terms("headline", null_to_empty("headline"))).alias(
            "headline_terms"
        ),
    )
    return materialize(analyzed).where("array_size(terms) > 0")


def _summarize_topics(clustered: DataFrame, num_top_terms: int) -> DataFrame:
    """Return each topic's `top_terms`, favoring terms that are common in its articles and rare in other topics."""
    counts = (
        clustered.selectExpr("topic_no", "explode(array_distinct(terms)) AS term")
        .groupBy("topic_no", "term")
        .count()
    )
    weighted = counts.withColumn(
        "weight", expr("count * power(count / sum(count) OVER (PARTITION BY term), 2)")
    )
    top_terms = top_n_per_group(
        weighted, "topic_no", [desc("weight"), "term"], num_top_terms
    )
    return aggregate(
        top_terms.groupBy("topic_no"),
        top_terms="sort_array(collect_list(struct(place, term))).term",
    )


def learn_topics(
    articles: DataFrame, topic_count: int = 8, num_top_terms: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster `article_terms` output with spherical k-means on TF-IDF vectors, adding `topic_no` and `top_terms`."""
    if articles.isEmpty():
        return articles.selectExpr("*", "0 AS topic_no", "terms AS top_terms")
    # Append a minimally weighted sentinel term to every article, as cosine distance is undefined for zero vectors.
    examples = articles.withColumn("words", array_append("terms", GAP))
    hashing_tf = HashingTF(
        numFeatures=_TOPIC_DIMENSIONS,
        binary=True,
        inputCol="words",
        outputCol="present",
    )
    tf_vectors = hashing_tf.transform(examples)
    idf_weights = (
        IDF(inputCol="present", outputCol="weighted", minDocFreq=3).fit(tf_vectors).idf
        + 1e-3
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="present", outputCol="features"
    )
    tfidf_vectors = materialize(
        idf_scaler.transform(tf_vectors).select(*articles.columns, "features")
    )
    kmeans = KMeans(
        k=topic_count,
        distanceMeasure="cosine",
        tol=1e-3,
        seed=seed,
        predictionCol="topic_no",
    )
    clustered = (
        kmeans.fit(tfidf_vectors)
        .transform(tfidf_vectors)
        .select(*articles.columns, "topic_no")
    )
    # Safe to broadcast: the summary has one row per topic.
    return clustered.join(
        broadcast(_summarize_topics(clustered, num_top_terms)), "topic_no"
    )


def predict_sections(articles: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Add `subset` and `predicted_section` to `article_terms` output, using naive Bayes on headline and body terms.

    The model is a DataFrame of counts by section and term, so it scales to any number of either. Each article is
    assigned the most likely section that shares a term with it, falling back to the largest section. A deterministic
    split on the URL hash holds out about a fifth of the labeled articles as the `test` subset.
    """
    subset_sql = "CASE WHEN section IS NULL THEN 'unlabelled' WHEN sha2(url, 256) < '3' THEN 'test' ELSE 'train' END"
    examples = articles.withColumn("subset", expr(subset_sql))
    terms_sql = "posexplode(array_union(terms, headline_terms)) AS (n, term)"
    tokens = examples.selectExpr("url", "subset", "section", terms_sql)
    with temporary_tables(articles.sparkSession) as materialize_temp:
        train_groups = tokens.where("subset = 'train'").groupBy("section", "term")
        counts = aggregate(train_groups, uses="count(*)", articles="count_if(n = 0)")
        counts, vocab_size = materialize_with_metric(
            counts, "count(DISTINCT term)", materialize_temp
        )
        sections = aggregate(
            counts.groupBy("section"), prior="ln(sum(articles))", size="sum(uses)"
        )
        sections, default_section = materialize_with_metric(
            sections, "max_by(section, struct(prior, section))", materialize_temp
        )

        term_weights = counts.select(
            "term", "section", log1p(col("uses") / smoothing).alias("gain")
        )
        # Add a row with a null section for each term, used to count an article's in-vocabulary terms.
        model = union_all([term_weights, counts.select("term").distinct()])
        matches = skew_aware_join(
            tokens.select("url", "term"),
            model,
            HotKeys.of(tokens, "term"),
            ["url"],
            "inner",
        )
        totals = aggregate(
            matches.groupBy("url", "section"), gain="sum(gain)", shared="count(*)"
        )
        candidates = totals.withColumn(
            "known", expr("max(shared) OVER (PARTITION BY url)")
        ).join(sections, "section")
        score_sql = f"prior + gain - known * ln(size / {smoothing!r}D + {vocab_size:d})"
        best_sections = aggregate(
            candidates.groupBy("url"),
            best=f"max_by(section, struct({score_sql}, section))",
        )
        prediction = coalesce("best", lit(default_section)).alias("predicted_section")
        return materialize(
            examples.join(best_sections, "url", "left").select(
                *examples.columns, prediction
            )
        )


def _aggregate_crawl_outcomes(captures: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per page and crawl that fetched it, plus a row with a null `batch_id` for its stored history."""
    flags = [
        "article_body IS NOT NULL AS has_article",
        "content_type ILIKE 'text/html%' AS is_html",
    ]
    timeline = Timeline.of(
        captures.selectExpr("*", *flags),
        get_latest_versions(versions),
        ["has_article", "is_html"],
    )
    events = union_all([timeline.decisions(), versions.selectExpr("url", *flags)])
    return aggregate(
        events.groupBy("url", "batch_id"),
        stored_versions="count_if(batch_id IS NULL)",
        captures="count(batch_id)",
        changes="count_if(accepted AND reason != 'first')",
        comparisons="count_if(reason != 'first')",
        has_article="bool_or(has_article)",
        is_html="bool_or(is_html IS TRUE)",
    )


def forecast_changes(captures: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the `probability` of a new version and the `changed` label for previously seen pages in the latest crawl.

    Each revisit of a page is an example whose features use only data from before that crawl. A logistic regression
    is trained on the earlier crawls, so the latest crawl serves as the test set.
    """
    latest_id = max(collect_crawl_ids(captures), default=0)
    history_aggs = {
        "stored_versions": "sum(stored_versions)",
        "captures": "sum(captures)",
        "changes": "sum(changes)",
        "crawls": "count(batch_id)",
        "changed_crawls": "count_if(changes > 0)",
        "compared_crawls": "count_if(comparisons > 0)",
        "has_article": "bool_or(has_article)",
        "is_html": "bool_or(is_html)",
    }
    # Window partitions stay small, with one row per crawl.
    window_sql = "OVER (PARTITION BY url ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cumulative_exprs = [
        f"{agg_sql} {window_sql} AS {name}" for name, agg_sql in history_aggs.items()
    ]
    visits = (
        _aggregate_crawl_outcomes(captures, versions)
        .selectExpr("url", "batch_id", "changes > 0 AS changed", *cumulative_exprs)
        .where("captures IS NOT NULL")
        .selectExpr(
            "url",
            "batch_id",
            "changed",
            f"array({', '.join(_CHANGE_FEATURES)}) AS facts",
        )
    )
    visits, base_rate = materialize_with_metric(
        visits, f"avg(if(batch_id < {latest_id}, int(changed), NULL))"
    )
    examples = visits.withColumns(
        {"features": array_to_vector(col("facts")), "label": expr("double(changed)")}
    )
    test_set = examples.where(f"batch_id = {latest_id}")
    if base_rate in (None, 0, 1):
        return test_set.select(
            "url",
            lit(0.5 if base_rate is None else base_rate).alias("probability"),
            "changed",
        )
    model = LogisticRegression(maxIter=20, regParam=0.01, tol=1e-4).fit(
        examples.where(f"batch_id < {latest_id}")
    )
    probability = vector_to_array(col("probability"))[1]
    return model.transform(test_set).select(
        "url", probability.alias("probability"), "changed"
    )
