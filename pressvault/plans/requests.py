"""Apply a log of fetch and delete requests to a store, at a cost proportional to the pages requested.

No request creates a page, so the only ordering that matters for a URL is relative to its first delete. An aggregation
finds that delete, so no task has to sort the requests for a hot key.
"""

from pyspark.sql import DataFrame

from pressvault.operators.frames import aggregate
from pressvault.operators.skew import HotKeys, skew_aware_join
from pressvault.operators.versions import requested_field_exprs
from pressvault.plans.records import delete_records
from pressvault.scratch import temporary_tables, write_table
from pressvault.store.pages import PageStore

_VERBS = ("get", "body", "delete")
_REQUEST_ORDER_SQL = "struct(requested_at, request_id)"
_OUTCOME_SQL = f"""CASE
    WHEN verb IS NULL OR verb NOT IN {_VERBS} THEN 'bad_verb'
    WHEN version_no IS NULL OR first_delete < {_REQUEST_ORDER_SQL} THEN 'not_found'
    WHEN verb = 'body' AND body_version IS NULL THEN 'no_body'
    ELSE 'ok'
END AS outcome"""


def apply_requests(store: PageStore, requests: DataFrame, folder: str) -> DataFrame:
    """Process requests as if sequentially, ordered by `requested_at` and `request_id`, and apply their deletes.

    Returns the new table `<folder>/answers`, with one row per request. Its `outcome` is `bad_verb`, `not_found`
    (never stored, or deleted by an earlier request), `no_body` or `ok`. A `get` returns the requested fields, and a
    `body` request returns `byte_count` and `body_sha256`. The bodies are written to `<folder>/bodies`, once per URL.

    The store is updated last and atomically, so a failed job can be retried with a new folder.
    """
    store.refresh()
    with temporary_tables(store.spark) as materializer:
        agg_exprs = {
            f"first_{verb}": f"min({_REQUEST_ORDER_SQL}) FILTER (WHERE verb = '{verb}')"
            for verb in ("body", "delete")
        }
        urls = materializer(
            aggregate(requests.where(f"verb IN {_VERBS}").groupBy("url"), **agg_exprs)
        )
        body_urls = urls.where(
            "first_body < first_delete OR first_body IS NOT NULL AND first_delete IS NULL"
        )
        metadata_exprs = [
            "bigint(length(body)) AS byte_count",
            "sha2(body, 256) AS body_sha256",
        ]
        bodies = (
            store.pages(body_urls, materializer)
            .where("body IS NOT NULL")
            .selectExpr("url", "version_no", *metadata_exprs, "body")
        )
        bodies = write_table(bodies, f"{folder}/bodies").drop("version_no", "body")

        pages = (
            store.records(urls)
            .drop("body_sha256")
            .join(urls, "url")
            .join(bodies, "url", "left")
        )
        request_df = requests.select(
            "request_id", "requested_at", "verb", "url", "field_names"
        )
        responses = skew_aware_join(
            request_df, pages, HotKeys.of(request_df, "url"), ["request_id"]
        ).selectExpr("*", _OUTCOME_SQL)
        responses = responses.selectExpr(
            "request_id",
            "verb",
            "url",
            "outcome",
            "if(outcome IN ('ok', 'no_body'), version_no, NULL) AS version_no",
            *requested_field_exprs("outcome = 'ok' AND verb = 'get'"),
            *(
                f"if(outcome = 'ok' AND verb = 'body', {name}, NULL) AS {name}"
                for name in bodies.drop("url").columns
            ),
        )
        responses = write_table(responses, f"{folder}/answers")
    deletes = responses.where("outcome = 'ok' AND verb = 'delete'")
    if not deletes.isEmpty():
        delete_records(store, deletes)
    return responses
