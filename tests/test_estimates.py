"""Test approximate and ML queries against their error bounds or held-out accuracy."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pressvault.operators import learning, sketches
from pressvault.operators.index import Analyzer
from pressvault.schemas import INPUT_TABLES
from pressvault.sources.tables import create_literal_df, read_table
from tests.brute_force.expected import group_rows, site
from tests.brute_force.pages import media_type
from tests.support import all_queries, collect_rows, collect_sorted_tuples

QUERIES = all_queries()


def run(spark, query_name, tables):
    return collect_rows(QUERIES[query_name](spark, tables.data_dir))


def top_value_fraction(values):
    return Counter(values).most_common(1)[0][1] / len(values)


def test_distinct_url_estimates(spark, tables):
    by_host = group_rows(
        (row for row in tables.table("captures") if row["url"] is not None), site
    )
    rows = run(spark, "approx_distinct_urls", tables)
    assert sum(row["row_count"] for row in rows) == sum(map(len, by_host.values()))
    for row in rows:
        batch_urls = {
            capture["url"]
            for capture in by_host[row["host"]]
            if capture["batch_id"] == row["batch_id"]
        }
        cumulative_urls = {
            capture["url"]
            for capture in by_host[row["host"]]
            if capture["batch_id"] <= row["batch_id"]
        }
        assert row["urls_in_crawl"] == pytest.approx(len(batch_urls), rel=0.05, abs=2)
        assert row["urls_so_far"] == pytest.approx(
            len(cumulative_urls), rel=0.05, abs=2
        )


def test_distinct_url_estimates_for_high_cardinality_host(spark):
    captures = spark.range(900_000).selectExpr(
        "concat('http://a/', id % 600000) AS url", "id DIV 450000 AS batch_id"
    )
    estimates = sketches.estimate_distinct_urls(
        sketches.build_url_sketches(captures)
    ).orderBy("batch_id")
    actual = [
        row[name]
        for row in collect_rows(estimates)
        for name in ("urls_in_crawl", "urls_so_far")
    ]
    assert actual == pytest.approx([450_000, 450_000, 450_000, 600_000], rel=0.03)


def test_size_quantiles(spark, tables):
    captures_with_size = [
        row for row in tables.captures if row["size_bytes"] is not None
    ]
    by_type = group_rows(
        captures_with_size, lambda row: media_type(row["content_type"])
    )
    rows = run(spark, "approx_size_quantiles", tables)
    assert {row["media_type"] for row in rows} == set(by_type)
    for row in rows:
        sizes = sorted(capture["size_bytes"] for capture in by_type[row["media_type"]])
        assert (row["capture_count"], row["min_bytes"], row["max_bytes"]) == (
            len(sizes),
            sizes[0],
            sizes[-1],
        )
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((q - 0.005) * len(sizes))
            max_rank = math.ceil((q + 0.005) * len(sizes))
            assert row[name] in sizes[max(min_rank - 1, 0) : max_rank]


def test_hit_cluster_labels(spark, tables):
    hits = [doc for doc in tables.index.documents if "stadt" in doc["terms"]["body"]]
    terms = {
        hit["url"]: {*hit["terms"]["headline"], *hit["terms"]["article_body"]}
        for hit in hits
    }
    rows = run(spark, "cluster_hits", tables)
    cluster_sizes = Counter(row["topic_label"] for row in rows)
    labels = set(cluster_sizes) - {None}
    assert sorted(row["url"] for row in rows) == sorted(terms)
    assert len(labels) <= 20 and "stadt" not in labels
    assert all(
        2 <= sum(label in doc_terms for doc_terms in terms.values()) <= len(hits) / 2
        for label in labels
    )
    for row in rows:
        assert row["topic_label"] in (labels & terms[row["url"]] or {None})
        assert row["topic_size"] == cluster_sizes[row["topic_label"]]
    nonempty_hit_count = sum(map(bool, terms.values()))
    assert (
        nonempty_hit_count < 100
        or len(rows) - cluster_sizes[None] >= 0.6 * nonempty_hit_count
    )


def test_topic_model(spark, tables):
    terms = {
        doc["url"]: doc["terms"]["article_body"]
        for doc in tables.index.documents
        if doc["terms"]["article_body"]
    }
    rows = run(spark, "learn_topics", tables)
    assert sorted(row["url"] for row in rows) == sorted(terms)
    for topic_no, members in group_rows(rows, "topic_no").items():
        (top_terms,) = {tuple(row["top_terms"]) for row in members}
        assert 0 <= topic_no < 8 and 1 <= len(set(top_terms)) == len(top_terms) <= 5
        assert set(top_terms) <= {term for row in members for term in terms[row["url"]]}
    labelled = [row for row in rows if row["section"] is not None]
    if len(labelled) >= 1000:
        topics = [
            [row["section"] for row in members]
            for members in group_rows(labelled, "topic_no").values()
        ]
        purity = sum(
            top_value_fraction(sections) * len(sections) for sections in topics
        ) / len(labelled)
        assert purity >= top_value_fraction([row["section"] for row in labelled]) + 0.3


def test_section_classifier(spark, tables):
    rows = run(spark, "classify_sections", tables)
    subsets = group_rows(rows, "subset")
    assert len(rows) == sum(
        bool(doc["terms"]["article_body"]) for doc in tables.index.documents
    )
    assert {row["predicted_section"] for row in rows} <= {
        row["section"] for row in subsets["train"]
    }
    for row in rows:
        is_test = hashlib.sha256(row["url"].encode()).hexdigest()[0] in "012"
        assert row["subset"] == (
            "unlabelled" if row["section"] is None else "test" if is_test else "train"
        )
    if len(subsets["train"]) >= 1000:
        accuracy = np.mean(
            [row["predicted_section"] == row["section"] for row in subsets["test"]]
        )
        assert (
            accuracy
            >= top_value_fraction([row["section"] for row in subsets["test"]]) + 0.5
        )


def test_models_handle_single_unlabelled_article(spark):
    records = create_literal_df(
        spark, INPUT_TABLES["stored_versions"], [{"url": "a", "article_body": "Haus"}]
    )
    articles = learning.article_terms(records, Analyzer())
    assert collect_sorted_tuples(
        learning.learn_topics(articles), "topic_no", "top_terms"
    ) == [(0, ["haus"])]
    assert collect_sorted_tuples(
        learning.predict_sections(articles), "predicted_section"
    ) == [(None,)]


def test_models_use_rare_terms_in_large_vocabulary(spark):
    common_terms_expr = "transform(sequence(1, 40000), n -> string(n))"
    terms_expr = (
        f"array_append({common_terms_expr}, if(id % 2 = 0, 'even', 'odd')) AS terms"
    )
    columns = [
        "string(id) AS url",
        "string(id % 2) AS section",
        terms_expr,
        "array('titel') AS headline_terms",
    ]
    articles = spark.range(16, numPartitions=2).selectExpr(*columns)
    topics = set(
        collect_sorted_tuples(
            learning.learn_topics(articles, topic_count=2), "section", "topic_no"
        )
    )
    assert topics in ({("0", 0), ("1", 1)}, {("0", 1), ("1", 0)})
    balanced_df = articles.where("sha2(url, 256) >= '3'").dropDuplicates(["section"])
    assert collect_sorted_tuples(
        learning.predict_sections(balanced_df), "section", "predicted_section"
    ) == [("0", "0"), ("1", "1")]


def test_classifier_distinguishes_thousands_of_sections(spark):
    columns = [
        "string(id) AS url",
        "string(id) AS section",
        "array(string(id)) AS terms",
    ]
    articles = spark.range(5000).selectExpr(
        *columns, "array(string(id)) AS headline_terms"
    )
    train_df = learning.predict_sections(articles).where("subset = 'train'")
    assert (
        train_df.count() > 3000
        and train_df.where("section != predicted_section").isEmpty()
    )


def test_download_extraction_returns_either_clean_text_or_error(spark, data_root):
    rows = collect_rows(QUERIES["extract_download_text"](spark, f"{data_root}/sf0.01"))
    assert all(
        bool(row["body_text"]) != bool(row["problem"])
        and "\0" not in (row["body_text"] or "")
        for row in rows
    )
    assert {row["format"] for row in rows if row["body_text"]} == {"pdf", "office"}


def test_change_forecast(spark, tables):
    latest_batch_id = max(row["batch_id"] for row in tables.captures)
    known_urls = set(tables.current) | {
        row["url"]
        for row in tables.merged.decisions
        if row["batch_id"] < latest_batch_id
    }
    decisions_by_url = group_rows(
        (row for row in tables.merged.decisions if row["batch_id"] == latest_batch_id),
        "url",
    )
    rows = run(spark, "predict_page_change", tables)
    assert sorted((row["url"], row["changed"]) for row in rows) == sorted(
        (url, any(row["accepted"] for row in decisions_by_url[url]))
        for url in known_urls & set(decisions_by_url)
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(rows) >= 1000:
        changed_probs = np.array([row["probability"] for row in rows if row["changed"]])
        unchanged_probs = np.array(
            [row["probability"] for row in rows if not row["changed"]]
        )
        roc_auc = (np.sign(changed_probs[:, None] - unchanged_probs).mean() + 1) / 2
        assert roc_auc >= 0.65


def test_change_forecast_has_no_leakage_from_latest_crawl_content(spark, data_root):
    captures, stored = (
        read_table(spark, f"{data_root}/sf0.001", name)
        for name in ("captures", "stored_versions")
    )
    is_latest = col("batch_id") == captures.agg(F.max("batch_id")).first()[0]
    modified_df = captures.withColumn(
        "article_body", when(is_latest, "anders").otherwise(col("article_body"))
    )
    forecasts = (
        learning.forecast_changes(df, stored) for df in (captures, modified_df)
    )
    baseline_probs, modified_probs = (
        dict(collect_sorted_tuples(forecast, "url", "probability"))
        for forecast in forecasts
    )
    assert baseline_probs == pytest.approx(modified_probs, abs=1e-6)
