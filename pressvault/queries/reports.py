"""Reports and approximate statistics for crawls and the page store."""

from pyspark.sql import DataFrame, SparkSession

from pressvault.operators import reports, sketches
from pressvault.queries.inputs import read_current_records
from pressvault.scratch import new_folder, write_table
from pressvault.sources.tables import read_table


def most_discussed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 articles per crawl by comment count growth."""
    return reports.most_discussed(read_table(spark, data_dir, "captures"))


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and missing pages per crawl and host."""
    return reports.crawl_churn(
        read_table(spark, data_dir, "captures"),
        read_table(spark, data_dir, "stored_versions"),
    )


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage by host and media type, with subtotals."""
    return reports.storage_usage(read_table(spark, data_dir, "stored_versions"))


def section_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article volume and reader engagement by newspaper, section and month."""
    return reports.section_summary(read_current_records(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mergeable sketch per host and crawl, then estimate distinct URL counts from the sketches."""
    url_sketches = write_table(
        sketches.build_url_sketches(read_table(spark, data_dir, "captures")),
        new_folder(spark, "sketches"),
    )
    return sketches.estimate_distinct_urls(url_sketches)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size quantiles per media type for capacity planning."""
    return sketches.estimate_size_quantiles(read_table(spark, data_dir, "captures"))
