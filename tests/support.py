"""Helpers for building small DataFrames and comparing results."""

import inspect
import pkgutil
import re
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import import_module
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

import pressvault.queries
from pressvault.sources.tables import create_literal_df


def all_queries():
    """Return all built-in query functions, keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(pressvault.queries.__path__)
    ]
    modules = [
        import_module(f"pressvault.queries.{name}")
        for name in module_names
        if name not in ("inputs", "sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def create_url_df(spark, *urls):
    return create_literal_df(spark, {"url": "string"}, [{"url": url} for url in urls])


def body_terms(store, index_name="web"):
    return collect_sorted_tuples(
        store.index(index_name).entries(["body"]), "url", "term"
    )


def read_parquet_rows(path):
    return pq.ParquetFile(path).read().to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (
            tuple(row[name] for name in columns)
            for row in collect_rows(df.select(*columns))
        ),
        key=_exact_part,
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = create_literal_df(
        spark, {"value": data_type}, ({"value": value} for value in values)
    )
    return df.select(function(df["value"])).toArrow()[0].to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput(.*)", plan)))
    )


def count_rows_per_partition(df):
    """Return the row count of each non-empty partition."""
    return [
        row_count
        for _, row_count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the completed task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info
    ]


def _exact_part(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def assert_same_rows(actual, expected, columns):
    """Assert that two collections of dicts match on the given columns, ignoring row order."""
    actual_rows, expected_rows = (
        [tuple(row[name] for name in columns) for row in rows]
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_exact_part), sorted(expected_rows, key=_exact_part)
    ):
        approx_row = [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]
        assert dict(zip(columns, actual_row)) == dict(zip(columns, approx_row))
    assert len(actual_rows) == len(expected_rows)


def assert_same_tables(actual_df, expected_df):
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df), expected_df.columns
    )
