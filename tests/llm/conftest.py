import pyarrow.parquet as pq
import pytest

from pressvault.session import settings
from tests.llm.corpus import SKEW_CONF


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Keep partition counts low while still exercising multi-partition execution."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    with settings(spark, SKEW_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return the sample documents sorted by `doc_id`."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
