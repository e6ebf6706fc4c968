"""Streaming jobs over scraped captures: hourly crawl activity and search alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from pressvault.functions.fields import site
from pressvault.functions.times import truncate_to_utc_hour
from pressvault.operators.forms import Forms, match_forms
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.index import Analyzer, ScannedIndex
from pressvault.schemas import ARRIVAL_COLUMNS
from pressvault.scratch import temporary_tables
from pressvault.sources.tables import collect_crawl_ids
from pressvault.store.buckets import Table
from pressvault.store.table_set import Run, TableSet
from pressvault.streaming.common import start_table_stream

_HOURLY_KEY_COLUMNS = {"host": "string", "hour_start": "timestamp"}
_METRIC_COLUMNS = {
    "capture_count": "bigint",
    "total_bytes": "bigint",
    "article_count": "bigint",
}
COUNTED_CAPTURES = Table(
    "counted_captures",
    {**ARRIVAL_COLUMNS, **_HOURLY_KEY_COLUMNS, **_METRIC_COLUMNS},
    tuple(ARRIVAL_COLUMNS),
    buckets=1,
)
# Bucket by day, since a micro-batch spans many hosts but few days.
_EPOCH_DAY_EXPR = "unix_seconds(hour_start) DIV 86400"
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {**_HOURLY_KEY_COLUMNS, **_METRIC_COLUMNS},
    tuple(_HOURLY_KEY_COLUMNS),
    hashed_by=_EPOCH_DAY_EXPR,
    buckets=256,
)

ALERTS = Table(
    "alerts",
    {
        "form_id": "bigint",
        "url": "string",
        **ARRIVAL_COLUMNS,
        "capture_ts": "timestamp",
        "headline": "string",
    },
    ("form_id", "url"),
    buckets=1,
)


def start_activity_monitor(
    captures: DataFrame, tables: TableSet, every: str | None = None
) -> StreamingQuery:
    """Maintain capture, byte and article totals per host and hour in `HOURLY_ACTIVITY`, with no limit on late data.

    Rows are deduplicated within and across micro-batches. Only counted rows from the same crawl are checked.
    """
    metrics_df = (
        captures.where("url IS NOT NULL AND capture_ts IS NOT NULL")
        .withColumns(
            {"host": site("url"), "hour_start": truncate_to_utc_hour("capture_ts")}
        )
        .selectExpr(
            *ARRIVAL_COLUMNS,
            *_HOURLY_KEY_COLUMNS,
            "1L AS capture_count",
            "coalesce(size_bytes, 0) AS total_bytes",
            "bigint(article_body IS NOT NULL) AS article_count",
        )
    )

    def update_totals(run: Run, batch_df: DataFrame) -> None:
        counted_df = tables.read(COUNTED_CAPTURES).where(
            col("batch_id").isin(collect_crawl_ids(batch_df))
        )
        run.append(
            COUNTED_CAPTURES,
            batch_df.distinct().join(counted_df, list(ARRIVAL_COLUMNS), "left_anti"),
        )
        new_df = run.added(COUNTED_CAPTURES)
        affected_buckets = run.layout(HOURLY_ACTIVITY).buckets_of(new_df)
        by_host_hour = union_all(
            [tables.read(HOURLY_ACTIVITY, affected_buckets), new_df]
        ).groupBy(*_HOURLY_KEY_COLUMNS)
        run.replace(
            HOURLY_ACTIVITY,
            aggregate(
                by_host_hour, **{name: f"sum({name})" for name in _METRIC_COLUMNS}
            ),
            affected_buckets,
        )

    return start_table_stream(
        metrics_df, tables, [HOURLY_ACTIVITY, COUNTED_CAPTURES], update_totals, every
    )


def start_search_alerts(
    captures: DataFrame,
    tables: TableSet,
    forms: DataFrame,
    analyzer: Analyzer = Analyzer(),
    every: str | None = None,
) -> StreamingQuery:
    """Append the first matching article capture for each saved search and page to `ALERTS`.

    Saved searches are the forms with words or a phrase. Captures have no page text, so the article is searched instead.
    """
    saved_searches = Forms(forms, analyzer).with_text()
    articles_df = captures.where(
        "url IS NOT NULL AND capture_ts IS NOT NULL AND article_body IS NOT NULL"
    )

    def append_alerts(run: Run, batch_df: DataFrame) -> None:
        # Deduplicate before matching: most captures repeat an earlier one, and only the first can raise an alert.
        by_content = batch_df.groupBy(
            "url", "headline", "date_published", col("article_body").alias("body_text")
        )
        deduplicated_df = by_content.agg(
            F.min(struct(*ARRIVAL_COLUMNS, "capture_ts")).alias("capture")
        )
        with temporary_tables(tables.spark) as materialize:
            hits_df = match_forms(
                ScannedIndex(materialize(deduplicated_df), analyzer, key="capture"),
                saved_searches,
            )
            first_hits_df = aggregate(
                hits_df.groupBy(*ALERTS.key),
                first="min(capture)",
                headline="min_by(headline, capture)",
            )
            new_alerts_df = first_hits_df.join(
                tables.read(ALERTS), list(ALERTS.key), "left_anti"
            )
            run.append(ALERTS, new_alerts_df.select(*ALERTS.key, "first.*", "headline"))

    return start_table_stream(articles_df, tables, [ALERTS], append_alerts, every)
