"""Compare every exact query with its brute-force reference implementation and its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from pressvault.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from pressvault.queries.sql import statements
from pressvault.schemas import INPUT_TABLES
from pressvault.session import settings
from pressvault.store.buckets import BUCKET_BYTES_SETTING
from tests.brute_force.expected import ExpectedResults
from tests.samples import write_tables
from tests.support import all_queries, assert_same_rows, get_executed_plan

QUERIES = all_queries()
EXACT_QUERY_NAMES = sorted(name for name in QUERIES if hasattr(ExpectedResults, name))

# Force the large-scale code paths on small tables, in a time zone with a fractional-hour UTC offset.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "5",
    BROADCAST_ROWS_SETTING: "0",
    BUCKET_BYTES_SETTING: "10000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


class QueryResults:
    """Run the queries that the selected tests need from a fixture concurrently, and cache their results and plans."""

    def __init__(self, spark, data_dir, request):
        def run_query(name):
            df = QUERIES[name](spark, data_dir)
            return df.toArrow(), get_executed_plan(df)

        self.data_dir = data_dir
        self.expected = ExpectedResults(data_dir)
        selected_tests = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        with ThreadPoolExecutor(4) as pool:
            self._runs = {
                name: pool.submit(run_query, name)
                for name in {item.callspec.params["name"] for item in selected_tests}
            }

    def table(self, name):
        return self._runs[name].result()[0]

    def plan(self, name):
        return self._runs[name].result()[1]

    def check_against_brute_force(self, name):
        table = self.table(name)
        if name.startswith("export_"):
            location_cols = (
                ["source_file", "record_index"]
                if name == "export_archives"
                else ["file_name"]
            )
            assert len(table.group_by(location_cols).aggregate([])) == len(table)
            table = table.drop_columns(location_cols)
        assert_same_rows(
            table.to_pylist(), getattr(self.expected, name)(), table.column_names
        )


@pytest.fixture(scope="module")
def on_sample_tables(spark, data_root, request):
    return QueryResults(spark, f"{data_root}/sf0.01", request)


@pytest.fixture(scope="module")
def on_odd_tables(spark, odd_dir, request):
    with settings(spark, LARGE_SCALE_CONF):
        return QueryResults(spark, odd_dir, request)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, request):
    return QueryResults(
        spark, write_tables(tmp_path_factory.mktemp("empty"), {}), request
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_sample_tables_match_brute_force(on_sample_tables, name):
    assert len(on_sample_tables.table(name)) > 0
    on_sample_tables.check_against_brute_force(name)


@pytest.mark.parametrize("name", sorted(statements()))
def test_sample_tables_match_sql(on_sample_tables, name):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(
                f"{on_sample_tables.data_dir}/{table}.parquet"
            ).create_view(table)
        cursor = conn.execute(statements()[name])
        columns = [column for column, *_ in cursor.description]
        expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    assert on_sample_tables.table(name).column_names == columns
    assert_same_rows(on_sample_tables.table(name).to_pylist(), expected, columns)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_edge_case_tables_with_hot_keys_match_brute_force(on_odd_tables, name):
    on_odd_tables.check_against_brute_force(name)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_plans_avoid_cross_joins_and_non_arrow_udfs(
    on_sample_tables, on_odd_tables, name
):
    for plan in (on_sample_tables.plan(name), on_odd_tables.plan(name)):
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables_return_no_rows(on_empty_tables, name):
    assert len(on_empty_tables.table(name)) == 0
