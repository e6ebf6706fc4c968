"""Page version history: latest versions, new versions derived from captures, and point-in-time queries."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, concat, expr

from pressvault.functions.text import general_terms, group_positions_by_term
from pressvault.operators.addresses import (
    with_row_address,
    supports_row_addresses,
    select_by_address,
)
from pressvault.operators.changes import ARTICLE_DIGEST, classify_captures
from pressvault.operators.frames import aggregate
from pressvault.operators.responses import filter_complete_captures
from pressvault.operators.skew import HotKeys, forward_fill, is_large, skew_aware_join
from pressvault.operators.version_rule import ACCEPTED_REASONS
from pressvault.schemas import (
    ARRIVAL_COLUMNS,
    ARTICLE_FIELDS,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)
from pressvault.scratch import Materializer, materialize
from pressvault.sources.tables import create_literal_df

# Fields that inherit the previous version's value when they are null in the new capture.
_FORWARD_FILLED_FIELDS = (
    "content_type",
    *ARTICLE_FIELDS,
    "body_version",
    "body_sha256",
)

_ARRIVAL_ORDER_SQL = f"struct({', '.join(ARRIVAL_COLUMNS)})"
_UPDATES_COMMENT_COUNT_SQL = (
    "postings IS NOT NULL AND (accepted OR reason = 'article_same')"
)
_IS_VERSION_SQL = "(accepted OR reason = 'stored')"


def get_latest_versions(
    versions: DataFrame, urls: DataFrame | None = None, keep: Materializer | None = None
) -> DataFrame:
    """Return the row with the highest `version_no` per url, optionally limited to `urls`. Unused columns are pruned.

    For a Parquet table that is large or filtered by `urls`, rows are selected on their key columns and then fetched by
    row address, so the scan emits no other rows. Any other table is aggregated. Aggregation is also the fallback when
    there are too many addresses to fetch at once, unless the caller needs all columns anyway and passes a `keep`
    materializer for them.
    """

    def aggregate_latest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        latest = aggregate(
            df.groupBy("url"),
            **{name: f"max_by({name}, version_no)" for name in columns},
        )
        # Use an inner join: Spark would push a semi join below the aggregation, sending all of a hot url's
        # versions to one task.
        return (
            latest
            if urls is None
            else latest.join(urls.select("url").distinct(), "url")
        )

    aggregated = aggregate_latest(versions, versions.drop("url").columns).select(
        *versions.columns
    )
    if urls is None and not is_large(versions) or not supports_row_addresses(versions):
        return aggregated
    addresses = aggregate_latest(with_row_address(versions), ["row_address"])
    return select_by_address(
        versions, addresses, keep or materialize, otherwise=None if keep else aggregated
    )


@dataclass(frozen=True)
class Timeline:
    """The latest stored version (head) of each page plus its new captures, each classified as accepted or rejected."""

    rows: DataFrame
    hot: HotKeys

    @classmethod
    def of(
        cls,
        captures: DataFrame,
        heads: DataFrame | None,
        fields: Sequence[str] = (),
        keep: Materializer = materialize,
    ) -> "Timeline":
        """Classify the complete captures in arrival order, retaining `fields`. If `heads` is None, all pages are new.

        If `fields` includes `body_sha256`, which is null for an empty payload, `body_version` is derived from it.
        """
        captures = filter_complete_captures(captures)
        heads = (
            create_literal_df(captures.sparkSession, RECORD_COLUMNS)
            if heads is None
            else heads
        )
        hot_keys = HotKeys.of(captures, "url")
        accepted_sql = f"reason IN {ACCEPTED_REASONS}"
        derived_columns = {"accepted": expr(accepted_sql)}
        if "body_sha256" in fields:
            captures = captures.selectExpr("*", "bigint(NULL) AS body_version")
            fields = [*fields, "body_version"]
            derived_columns["body_version"] = expr(
                f"if({accepted_sql} AND body_sha256 IS NOT NULL, version_no, body_version)"
            )
        return cls(
            classify_captures(captures, heads, hot_keys, fields, keep).withColumns(
                derived_columns
            ),
            hot_keys,
        )

    def settled(self, keep: Materializer = materialize) -> "Timeline":
        """Materialize the timeline for reuse, dropping captures that neither add a version nor save a comment count."""
        return replace(
            self,
            rows=keep(
                self.rows.where(f"{_IS_VERSION_SQL} OR {_UPDATES_COMMENT_COUNT_SQL}")
            ),
        )

    def decisions(self) -> DataFrame:
        """Return each distinct capture with its `reason`, its `accepted` flag and the page's resulting `version_no`."""
        return self.rows.where("reason != 'stored'").drop("slice")

    def new_versions(self) -> DataFrame:
        """Return the accepted captures, with null fields forward-filled from the previous version."""
        fill_columns = {
            name: name for name in _FORWARD_FILLED_FIELDS if name in self.rows.columns
        }
        filled = forward_fill(
            self.rows.where(_IS_VERSION_SQL), self.hot, ["version_no"], fill_columns
        )
        return filled.where("accepted").drop("slice")

    def saved_counts(self) -> DataFrame:
        """Return the latest comment count saved for each page, with the stored count and the number of saves."""
        counts = self.rows.where(
            f"{_UPDATES_COMMENT_COUNT_SQL} OR reason = 'stored' AND postings IS NOT NULL"
        )
        return aggregate(
            counts.groupBy("url"),
            old_postings="max(postings) FILTER (WHERE reason = 'stored')",
            postings=f"max_by(postings, {_ARRIVAL_ORDER_SQL})",
            saves="count_if(reason != 'stored')",
            saves_without_version="count_if(reason = 'article_same')",
        ).where("saves > 0")

    def changed_records(self) -> DataFrame:
        """Return the current record and `versions_added` for each page with a new version or a saved comment count."""
        last_non_null_exprs = {
            name: f"max_by({name}, version_no) FILTER (WHERE {_IS_VERSION_SQL} AND {name} IS NOT NULL)"
            for name in ("capture_ts", "size_bytes", *_FORWARD_FILLED_FIELDS)
            if name in self.rows.columns
        }
        records = aggregate(
            self.rows.groupBy("url"),
            version_no="max(version_no)",
            **last_non_null_exprs,
            postings=f"max_by(postings, {_ARRIVAL_ORDER_SQL}) FILTER (WHERE {_UPDATES_COMMENT_COUNT_SQL} OR reason = 'stored')",
            versions_added="count_if(accepted)",
            saves=f"count_if({_UPDATES_COMMENT_COUNT_SQL})",
        )
        return records.where("versions_added + saves > 0").drop("saves")

    def missed_changes(self) -> DataFrame:
        """Return rejected captures whose `payload_sha256` differs from the last accepted one, with `size_change`."""
        with_head = self.rows.withColumn(
            "head", expr("if(accepted, struct(payload_sha256, size_bytes), NULL)")
        )
        return (
            forward_fill(with_head, self.hot, list(ARRIVAL_COLUMNS), {"head": "head"})
            .where("payload_sha256 != head.payload_sha256")
            .selectExpr(
                *ARRIVAL_COLUMNS,
                "url",
                "reason",
                "version_no AS head_version",
                "size_bytes - head.size_bytes AS size_change",
            )
        )


def compare_with_stored(captures: DataFrame, heads: DataFrame) -> DataFrame:
    """Compare each distinct, complete capture with its page's latest stored version, ignoring other captures.

    `unchanged` is true if the timestamp or the size matches. `article_status` is 0 if the capture has no article,
    2 if the article matches the stored one, and 1 otherwise.
    """
    captures = filter_complete_captures(captures)
    incoming = captures.selectExpr(
        "url",
        *ARRIVAL_COLUMNS,
        "capture_ts",
        "size_bytes",
        f"{ARTICLE_DIGEST} AS article",
    )
    stored = heads.selectExpr(
        "url",
        "version_no AS stored_version",
        "capture_ts AS stored_ts",
        "size_bytes AS stored_size",
        f"{ARTICLE_DIGEST} AS stored_article",
    )
    return skew_aware_join(
        incoming.distinct(), stored, HotKeys.of(captures, "url"), list(ARRIVAL_COLUMNS)
    ).selectExpr(
        *ARRIVAL_COLUMNS,
        "url",
        "stored_version",
        "stored_ts",
        "stored_size",
        "capture_ts <=> stored_ts OR size_bytes <=> stored_size AS unchanged",
        "CASE WHEN article IS NULL THEN 0 WHEN article = stored_article THEN 2 ELSE 1 END AS article_status",
    )


def requested_field_exprs(condition: str = "true") -> list[str]:
    """Build SQL expressions that null out each record field unless it is in `field_names` and `condition` holds.

    A null or empty `field_names` requests all fields.
    """
    is_requested_sql = "(coalesce(array_size(field_names), 0) = 0 OR array_contains(field_names, '{}'))"
    return [
        f"if({condition} AND {is_requested_sql.format(name)}, {name}, NULL) AS {name}"
        for name in RECORD_FIELDS
    ]


def resolve_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Look up each `(request_id, url, field_names)` request in the current records."""
    requests = requests.select("request_id", "url", "field_names")
    joined = skew_aware_join(
        requests, records, HotKeys.of(requests, "url"), ["request_id"]
    )
    return joined.selectExpr(
        "request_id",
        "version_no IS NOT NULL AS found",
        "url",
        "version_no",
        *requested_field_exprs(),
    )


def versions_as_of(versions: DataFrame, as_of_ts: datetime) -> DataFrame:
    """Return each page's last version captured at or before `as_of_ts`, with `replaced_at` and `is_current`."""
    field_exprs = {
        name: f"max_by({name}, struct(capture_ts, version_no)) FILTER (WHERE is_past)"
        for name in versions.drop("url").columns
    }
    pages = aggregate(
        versions.withColumn("is_past", col("capture_ts") <= as_of_ts).groupBy("url"),
        **field_exprs,
        replaced_at="min(capture_ts) FILTER (WHERE NOT is_past)",
        is_current=f"{field_exprs['version_no']} = max(version_no)",
    )
    return pages.where("version_no IS NOT NULL")


def compute_revisions(versions: DataFrame) -> DataFrame:
    """Return the edits between consecutive versions of an article, with counts of words added and removed."""
    snapshots = versions.selectExpr(
        "url", "version_no", "struct(capture_ts, headline, article_body) AS new"
    )
    hot_keys = HotKeys.of(versions, "url")
    pairs = forward_fill(
        hot_keys.split(snapshots, ["version_no"]),
        hot_keys,
        ["version_no"],
        {"old": "new"},
        own_row=False,
    )
    edited = pairs.where(
        "old.article_body IS NOT NULL AND new.article_body IS NOT NULL"
        " AND (old.article_body != new.article_body OR old.headline IS DISTINCT FROM new.headline)"
    )
    # Net count change per term. Old and new terms are concatenated, so positions below `old_length` are in the old text.
    term_deltas_sql = "transform(entries, entry -> aggregate(entry.positions, 0L, (n, pos) -> n + if(pos < old_length, -1, 1)))"
    return (
        edited.withColumns(
            {
                "old_terms": general_terms("old.article_body"),
                "terms": general_terms("new.article_body"),
            }
        )
        .withColumns(
            {
                "terms": concat("old_terms", "terms"),
                "old_length": array_size("old_terms"),
            }
        )
        .withColumn("entries", group_positions_by_term("terms"))
        .withColumn("gains", expr(term_deltas_sql))
        .selectExpr(
            "url",
            "version_no",
            "old.headline AS old_headline",
            "new.headline AS new_headline",
            "aggregate(gains, 0L, (n, gain) -> n + greatest(gain, 0)) AS words_added",
            "aggregate(gains, 0L, (n, gain) -> n - least(gain, 0)) AS words_removed",
            "(unix_micros(new.capture_ts) - unix_micros(old.capture_ts)) DIV 1000000 AS seconds_between",
        )
    )


def summarize_match_history(versions: DataFrame, predicate: Column) -> DataFrame:
    """Summarize the versions that match `predicate`, for each page with at least one match.

    Returns the match count, the first and last matching version, the earliest matching capture time, and
    `removed_in`, the first version after the last match.
    """
    summary = aggregate(
        versions.where(predicate).groupBy("url"),
        versions_with="count(*)",
        first_version="min(version_no)",
        last_version="max(version_no)",
        first_seen="min(capture_ts)",
    )
    version_keys = versions.select("url", "version_no")
    joined = skew_aware_join(
        version_keys, summary, HotKeys.of(version_keys, "url"), ["version_no"], "inner"
    )
    next_version_sql = "min(version_no) FILTER (WHERE version_no > last_version)"
    return aggregate(joined.groupBy(*summary.columns), removed_in=next_version_sql)
