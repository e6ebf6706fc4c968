"""Extract fields from DataFrames of HTML pages. Each page is parsed once, regardless of how many rules apply."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from pressvault.functions.fields import parse_comment_count, host, extract_html_charset
from pressvault.functions.markup import parse_html_outline, outline
from pressvault.functions.selectors import (
    ExtractionRule,
    build_rules_literal,
    match_rules,
    extract_rule_value,
)
from pressvault.functions.times import austrian_time, numeric_date, format_utc_timestamp
from pressvault.schemas import ARTICLE_FIELDS


@dataclass(frozen=True)
class NewspaperLayouts:
    """The two built-in page layouts. Hosts containing `gazette_host` use `gazette`; all others use `daily`.

    `article_type` and `breadcrumb_type` are the pages' microdata item types. `time_zone` applies to publication dates.
    """

    gazette_host: str = "vantrapost.example.net"
    article_type: str = "http://schema.example/Article"
    breadcrumb_type: str = "http://vocabulary.example/Breadcrumb"
    time_zone: str = "UTC"

    def _in_article(self, selector: str) -> ExtractionRule:
        return ExtractionRule(f"[itemtype={self.article_type}] {selector}")

    @property
    def daily(self) -> dict[str, ExtractionRule]:
        """Extraction rules for the daily layout, keyed by field name."""
        return {
            "category": ExtractionRule(
                "[typeof=v:Breadcrumb] a[property=v:title]", "trail"
            ),
            "headline": self._in_article("[itemprop=headline]"),
            "author": self._in_article("[itemprop=author]"),
            "date_text": self._in_article("[itemprop=datePublished]"),
            "article_body": self._in_article("[itemprop=articleBody]"),
            "old_count": ExtractionRule("#forumbarTop .info", "own_text"),
            "new_count": ExtractionRule(
                "#weiterLesenScroll .active.light small", "own_text"
            ),
        }

    @property
    def gazette(self) -> dict[str, ExtractionRule]:
        """Extraction rules for the gazette layout, keyed by field name. This layout has no comment count."""
        return {
            "category": ExtractionRule(
                f"[itemtype={self.breadcrumb_type}] [itemprop=title]", "trail_rest"
            ),
            "headline": self._in_article("[itemprop=headline]"),
            "author": self._in_article("[itemprop=author] .caps"),
            "date_text": self._in_article("[itemprop=datePublished]"),
            "article_body": self._in_article("[itemprop=articleBody]"),
        }

    def profile(self, url: str) -> Column:
        return when(host(url).contains(self.gazette_host), "gazette").otherwise("daily")


def extract_fields(pages: DataFrame, rules: Mapping[str, ExtractionRule]) -> DataFrame:
    """Add one column per named rule, extracted from the `html` column. The value is null if the rule has no match."""
    rules_col = build_rules_literal(pages.sparkSession, list(rules.values()))[0]
    fields = {
        name: extract_rule_value(expr(f"matches[{i}]"), rule.mode)
        for i, (name, rule) in enumerate(rules.items())
    }
    return (
        _with_rule_matches(pages, parse_html_outline("html"), rules_col)
        .withColumns(fields)
        .drop("matches")
    )


def _with_rule_matches(df: DataFrame, page_outline: Column, rules: Column) -> DataFrame:
    prepared_df = df.withColumns({"page_outline": page_outline, "page_rules": rules})
    return prepared_df.withColumn(
        "matches", match_rules("page_outline", "page_rules")
    ).drop("page_outline", "page_rules")


def scrape_payloads(
    df: DataFrame,
    payload: Column,
    charset: Column,
    layouts: NewspaperLayouts = NewspaperLayouts(),
    fallback_charset: str | None = None,
) -> DataFrame:
    """Add `profile`, the typed article fields and `postings` to rows with a `url` and an HTML payload.

    The fields are null if the payload is null, or if the charset is unknown and no `fallback_charset` is given.
    """
    daily_rules = layouts.daily
    gazette_rules = layouts.gazette
    is_gazette = expr("profile = 'gazette'")

    def get_matches(name: str) -> Column:
        daily_index, gazette_index = (
            list(rules).index(name) if name in rules else -1
            for rules in (daily_rules, gazette_rules)
        )
        return expr(
            f"get(matches, if(profile = 'gazette', {gazette_index}, {daily_index}))"
        )

    def extract_value(name: str, mode: str = "text") -> Column:
        return extract_rule_value(get_matches(name), mode)

    daily_category, gazette_category = (
        extract_value("category", rules["category"].mode)
        for rules in (daily_rules, gazette_rules)
    )
    date_text = extract_value("date_text")
    time_zone = layouts.time_zone
    fields = {
        "category": when(is_gazette, gazette_category).otherwise(daily_category),
        "headline": extract_value("headline"),
        "author": extract_value("author"),
        "date_published": when(
            is_gazette, numeric_date(date_text, time_zone)
        ).otherwise(austrian_time(date_text, time_zone)),
        "article_body": extract_value("article_body"),
        "postings": parse_comment_count(
            extract_value("old_count"), extract_value("new_count")
        ),
    }
    rules = build_rules_literal(
        df.sparkSession, list(daily_rules.values()), list(gazette_rules.values())
    )[is_gazette.cast("int")]
    with_profile = df.withColumn("profile", layouts.profile("url"))
    return (
        _with_rule_matches(
            with_profile, outline(payload, charset, fallback_charset), rules
        )
        .withColumns(fields)
        .drop("matches")
    )


def scrape_pages(
    pages: DataFrame, layouts: NewspaperLayouts = NewspaperLayouts()
) -> DataFrame:
    """Apply `scrape_payloads` to a DataFrame with `url` and decoded `html` columns."""
    return scrape_payloads(pages, expr("binary(html)"), lit("utf-8"), layouts)


def scrape_declared_html(
    df: DataFrame, payload_col: str, layouts: NewspaperLayouts = NewspaperLayouts()
) -> DataFrame:
    """Scrape the rows whose `content_type` declares HTML and a charset. Other payloads are not sent to Python."""
    charset = extract_html_charset("content_type")
    return scrape_payloads(
        df, when(charset.isNotNull(), col(payload_col)), charset, layouts
    )


def rescrape(
    records: DataFrame, layouts: NewspaperLayouts = NewspaperLayouts()
) -> DataFrame:
    """Correct stored records by scraping their `body` again. Fields that are not found keep their stored values.

    `corrections` lists each changed field as `(field_name, old_value, new_value)`.
    """

    def build_correction(name: str) -> Column:
        old, new = col(f"stored.{name}"), col(name)
        old_text, new_text = (
            (format_utc_timestamp(old), format_utc_timestamp(new))
            if ARTICLE_FIELDS[name] == "timestamp"
            else (old, new)
        )
        entry = struct(
            lit(name).alias("field_name"),
            old_text.alias("old_value"),
            new_text.alias("new_value"),
        )
        return when(
            expr(f"{name} IS NOT NULL AND {name} IS DISTINCT FROM stored.{name}"), entry
        )

    return (
        scrape_declared_html(
            records.withColumn("stored", struct(*ARTICLE_FIELDS, "postings")),
            "body",
            layouts,
        )
        .withColumn(
            "corrections", array_compact(array(*map(build_correction, ARTICLE_FIELDS)))
        )
        .withColumns(
            {name: coalesce(name, f"stored.{name}") for name in ARTICLE_FIELDS}
        )
        .withColumn("postings", col("stored.postings"))
        .select(*records.columns, "corrections")
    )
