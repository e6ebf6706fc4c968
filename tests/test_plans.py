"""Test the query plan properties that job performance on a cluster depends on."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from pressvault.operators.index import Analyzer, analyze_fields, build_term_entries
from pressvault.operators.selection import apply_bloom_filter
from pressvault.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, skew_aware_join
from pressvault.operators.versions import get_latest_versions
from pressvault.scratch import new_folder, temporary_tables
from pressvault.session import settings
from pressvault.sources.tables import read_table
from tests.support import (
    all_queries,
    get_executed_plan,
    count_rows_per_partition,
    collect_sorted_tuples,
)

QUERIES = all_queries()


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    [
        "detect_changes",
        "get_records",
        "search_sites",
        "section_report",
        "storage_report",
    ],
)
def test_unused_body_column_is_pruned(spark, data_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "body:binary" not in get_executed_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    ["scrape_articles", "extract_with_profiles", "analyze_english", "search_combined"],
)
def test_plan_has_single_python_udf_evaluation(spark, data_dir, name):
    assert (
        get_executed_plan(QUERIES[name](spark, data_dir)).count("ArrowEvalPython") == 1
    )


def test_building_term_entries_avoids_shuffle(spark, data_dir):
    analyzed_df = analyze_fields(
        read_table(spark, data_dir, "stored_versions"),
        Analyzer(),
        ["headline", "author"],
    )
    assert "Exchange" not in get_executed_plan(build_term_entries(analyzed_df))


def test_older_versions_are_filtered_before_any_shuffle(spark, data_dir):
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_executed_plan(
            get_latest_versions(read_table(spark, data_dir, "stored_versions"))
        )
    assert "Exchange hashpartitioning" not in plan and "max_by" not in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 2)
    filtered_df = apply_bloom_filter(df, keys_df, ["id"])
    assert (
        filtered_df.where("id % 2 = 0").count() == 100_000
        and filtered_df.count() < 100_100
    )
    assert (
        filtered_df.count()
        + apply_bloom_filter(df, keys_df, ["id"], "left_anti").count()
        == 200_000
    )


@pytest.mark.parametrize(
    "name", ["search_archive", "most_discussed_articles", "term_trends"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(QUERIES[name](spark, data_dir))
    )


def test_skew_aware_join_splits_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    no_aqe_conf = {HOT_KEY_ROWS_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, no_aqe_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hot_keys = HotKeys.of(df, "key")
        assert collect_sorted_tuples(
            df.where(hot_keys.is_hot).select("key").distinct(), "key"
        ) == [(0,)]
        joined_df = skew_aware_join(
            df, spark.range(9000).toDF("key"), hot_keys, ["id"], "inner"
        )
        partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 2000


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    df = spark.range(30_000).selectExpr("id % 3000 AS key")
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "5", "spark.sql.shuffle.partitions": "1000"}
    ):
        assert len(HotKeys.of(df, "key").sizes) == 3000


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with temporary_tables(spark) as materialize:
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists()


def test_new_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(mock_spark, "table")
