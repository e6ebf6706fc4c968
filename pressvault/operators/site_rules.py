"""Table-driven extraction rules per site, so adding a site only requires new rows.

A page uses the rules with the longest `host_text` contained in its host. With many sites, each distinct host is
exploded into substrings of every `host_text` length, which are equi-joined to the sites. This keeps the per-page cost
independent of the number of sites and keeps the rules out of the query plan. With few sites, a linear search is used.
"""

import json
import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from pressvault.functions.fields import parse_comment_count, host
from pressvault.functions.markup import parse_html_outline, outline
from pressvault.functions.selectors import (
    PARSED_RULE_FIELDS,
    PARSED_RULES_TYPE,
    parse_rules,
    match_rules,
    extract_rule_value,
)
from pressvault.functions.times import austrian_time, numeric_date
from pressvault.operators.frames import aggregate
from pressvault.operators.skew import HotKeys, QueryTable, skew_aware_join
from pressvault.scratch import Materializer, materialize, materialize_with_metric

_log = logging.getLogger(__name__)

# Field names of the site rules used during ingestion.
STORED_RULE_FIELDS = (
    "category",
    "headline",
    "author",
    "date_text",
    "article_body",
    "old_count",
    "new_count",
)

_SMALL_SITE_COUNT = 8
_BROADCAST_BYTES = 64 << 20
_MAX_WARNINGS = 100


def match_hosts_to_sites(hosts: DataFrame, sites: DataFrame) -> DataFrame:
    """Match each `host` to the longest `host_text` it contains, breaking ties alphabetically. Drop unmatched hosts."""
    sites = sites.select("host_text").distinct()
    lengths = [
        length
        for (length,) in sites.select(F.length("host_text"))
        .dropna()
        .distinct()
        .collect()
    ]
    valid_lengths_sql = f"filter(CAST(array({', '.join(map(str, lengths))}) AS array<int>), n -> n <= length(host))"
    ngrams_sql = "transform(sequence(1, length(host) - n + 1), start -> substring(host, start, n))"
    substrings_sql = f"explode(array_distinct(flatten(transform({valid_lengths_sql}, n -> {ngrams_sql})))) AS host_text"
    matches = (
        hosts.select("host")
        .distinct()
        .selectExpr("host", substrings_sql)
        .join(sites, "host_text")
    )
    return aggregate(
        matches.groupBy("host"),
        host_text="min(struct(-length(host_text), host_text)).host_text",
    )


def _skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    materializer: Materializer,
) -> DataFrame:
    """Left-join `lookup_df`, broadcasting it if small to avoid shuffling the pages, and otherwise salting hot keys."""
    lookup_df, size_bytes = materialize_with_metric(
        lookup_df, "nvl(sum(octet_length(to_json(struct(*)))), 0)", materializer
    )
    if size_bytes <= _BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, "left")
    return skew_aware_join(df, lookup_df, HotKeys.of(df, key), salt_columns)


class SiteRules:
    """Extraction rules from a table of `rule_id`, `host_text`, `field_name`, `selector`, `rule_mode` and `attr_name`.

    Up to `_MAX_WARNINGS` invalid rules are logged; `report` lists all of them.
    """

    def __init__(self, rules_df: DataFrame):
        self._rules = QueryTable(
            parse_rules(rules_df).select("host_text", *PARSED_RULE_FIELDS, "problem")
        )
        for rule in self.report().where("problem IS NOT NULL").take(_MAX_WARNINGS):
            _log.warning(
                "Site rule %s is unusable and gives null: %s",
                rule.rule_id,
                rule.problem,
            )
        collected_rules = self._rules.listed
        self._has_few_sites = (
            collected_rules is not None
            and len({rule["host_text"] for rule in collected_rules})
            <= _SMALL_SITE_COUNT
        )

    def report(self) -> DataFrame:
        """Return one row per rule, with its validation error in `problem` (null if the rule is valid)."""
        return self._rules.rows.select(
            "rule_id", "host_text", "field_name", "rule_mode", "problem"
        )

    def _routed(
        self, df: DataFrame, salt_columns: Sequence[str], materializer: Materializer
    ) -> DataFrame:
        """Add a `site` struct based on `url`: the matching `host_text` and its `rules` sorted by ID, which may be null."""
        url_host = coalesce(host("url"), lit(""))
        if self._has_few_sites:
            sorted_rules = sorted(
                self._rules.listed,
                key=lambda r: (-len(r["host_text"]), r["host_text"], r["rule_id"]),
            )
            rules_by_site = groupby(sorted_rules, lambda rule: rule["host_text"])
            sites_json = json.dumps(
                [
                    {"host_text": host_text, "rules": list(rules)}
                    for host_text, rules in rules_by_site
                ]
            )
            sites_col = from_json(
                lit(sites_json),
                f"array<struct<host_text: string, rules: {PARSED_RULES_TYPE}>>",
            )
            return df.withColumn(
                "site",
                get(
                    F.filter(sites_col, lambda site: url_host.contains(site.host_text)),
                    0,
                ),
            )

        rules = self._rules.rows
        site_rules = rules.groupBy("host_text").agg(
            sort_array(collect_list(struct(*PARSED_RULE_FIELDS))).alias("rules")
        )
        with_host = df.withColumn("host", url_host)
        # Any number of hosts may fall back to the default rules, so leave them out of the lookup table.
        host_to_site = match_hosts_to_sites(with_host, rules.where("host_text != ''"))
        with_site = _skew_aware_left_join(
            with_host, host_to_site, "host", salt_columns, materializer
        ).fillna({"host_text": ""})
        with_rules = _skew_aware_left_join(
            with_site, site_rules, "host_text", salt_columns, materializer
        )
        return with_rules.select(
            *df.columns, struct("host_text", "rules").alias("site")
        )

    def scrape(
        self,
        records: DataFrame,
        payload: Column,
        charset: Column,
        time_zone: str = "UTC",
        fallback_charset: str | None = None,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Scrape archive records like `scrape_payloads`, using the rules for the fields in `STORED_RULE_FIELDS`.

        If a field has several rules, the lowest `rule_id` is used. A missing or invalid rule yields null. Both built-in
        date formats are accepted. With many sites, the records are materialized first because their hosts are read twice.
        """
        for rule in (
            self.report()
            .where(f"field_name NOT IN {STORED_RULE_FIELDS}")
            .take(_MAX_WARNINGS)
        ):
            _log.warning(
                "Site rule %s is for the field %r, which is not stored.",
                rule.rule_id,
                rule.field_name,
            )

        def extract_value(name: str) -> Column:
            rule_index_sql = f"int(array_position(site.rules.field_name, '{name}')) - 1"
            return extract_rule_value(
                expr(f"get(matches, {rule_index_sql})"),
                expr(f"get(site.rules, {rule_index_sql}).rule_mode"),
            )

        return (
            self._routed(
                records if self._has_few_sites else materializer(records),
                ["source_file", "record_index"],
                materializer,
            )
            .withColumn("outline", outline(payload, charset, fallback_charset))
            .withColumn("matches", match_rules("outline", "site.rules"))
            .withColumns({name: extract_value(name) for name in STORED_RULE_FIELDS})
            .withColumn(
                "date_published",
                coalesce(
                    austrian_time("date_text", time_zone),
                    numeric_date("date_text", time_zone),
                ),
            )
            .withColumn(
                "postings", parse_comment_count(col("old_count"), col("new_count"))
            )
            .drop("site", "outline", "matches", "date_text", "old_count", "new_count")
        )

    def apply(
        self, pages: DataFrame, page_key: str, materializer: Materializer = materialize
    ) -> DataFrame:
        """Return one row per page and applicable rule, with the `page_key` column, the rule and its `field_value`."""
        with_site = self._routed(
            pages.selectExpr(f"{page_key} AS page_key", "url", "html"),
            ["page_key"],
            materializer,
        )
        parsed_pages = with_site.select(
            "page_key", "site.*", parse_html_outline("html").alias("outline")
        )
        rule_matches = arrays_zip(
            "rules", match_rules("outline", "rules").alias("matches")
        )
        return parsed_pages.select(
            "page_key", "host_text", inline(rule_matches)
        ).select(
            col("page_key").alias(page_key),
            "rules.rule_id",
            "host_text",
            "rules.field_name",
            extract_rule_value(col("matches"), col("rules.rule_mode")).alias(
                "field_value"
            ),
        )
