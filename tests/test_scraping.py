import pytest
from pyspark.sql.functions import explode

from pressvault.functions.fields import category_path, parse_comment_count, size_label
from pressvault.functions.selectors import ExtractionRule
from pressvault.functions.times import austrian_time, numeric_date, warc_time
from pressvault.operators.scraping import (
    NewspaperLayouts,
    extract_fields,
    rescrape,
    scrape_pages,
)
from pressvault.operators.site_rules import SiteRules
from pressvault.queries.inputs import read_current_records
from pressvault.schemas import INPUT_TABLES
from pressvault.session import settings
from pressvault.sources.tables import create_literal_df
from tests.support import (
    evaluate_column_function,
    get_executed_plan,
    collect_rows,
    get_shuffled_columns,
    collect_sorted_tuples,
    utc,
)

# Both pages use synthetic markup.
DAILY_PAGE = """
<span typeof="v:Breadcrumb"><a property="v:title">Etat</a></span>
<span typeof="v:Breadcrumb"><a property="v:title">TV</a></span>
<span typeof="v:Breadcrumb"><a property="v:title">Fernsehkritik: TV-Tagebuch</a></span>
<div itemtype="http://schema.org/Article">
  <h1 itemprop="headline">Die &quot;ZiB&quot; zu Mittag schweigt: Hundepunks nicht im Bild</h1>
  <span itemprop="author">Christian Schachinger</span>
  <span itemprop="datePublished">28. Juli 2014, 17:24</span>
  <div itemprop="articleBody"><p>Facebook-Seite der "ZiB":<p>Beispieltext.</div>
</div>"""
GAZETTE_PAGE = """
<ul itemtype="http://data-vocabulary.org/Breadcrumb">
  <li itemprop="title">Home<li itemprop="title">Feuilleton<li itemprop="title">Kunstmarkt
</ul>
<div itemtype="http://schema.org/Article">
  <h2 itemprop="headline"><span>Raubgrabungen</span> Die wandernden Helme aus Aragonien</h2>
  <span itemprop="author">Von <span class="caps">Clementine K&uuml;gler, Madrid</span></span>
  <span itemprop="datePublished">11.07.2014,</span>
  <div itemprop="articleBody">&copy; INTERFOTO<p>Seit Jahren kommt es in Spanien zu
    Plünderungen archäologischer Funde.</p></div>
</div>"""


def scrape_single_page(spark, url, html, time_zone="UTC"):
    layouts = NewspaperLayouts(
        "gazette.test",
        "http://schema.org/Article",
        "http://data-vocabulary.org/Breadcrumb",
        time_zone,
    )
    pages = create_literal_df(
        spark, {"url": "string", "html": "string"}, [{"url": url, "html": html}]
    )
    return collect_rows(scrape_pages(pages, layouts).drop("url", "html"))[0]


def test_daily_layout_with_public_vocabularies(spark):
    assert scrape_single_page(spark, "http://daily.test/gazette.test", DAILY_PAGE) == {
        "profile": "daily",
        "category": "Etat > TV > Fernsehkritik: TV-Tagebuch",
        "headline": 'Die "ZiB" zu Mittag schweigt: Hundepunks nicht im Bild',
        "author": "Christian Schachinger",
        "date_published": utc(2014, 7, 28, 17, 24),
        "article_body": 'Facebook-Seite der "ZiB": Beispieltext.',
        "postings": None,
    }


def test_gazette_layout_with_public_vocabularies(spark):
    assert scrape_single_page(
        spark, "http://notgazette.test.example/a", GAZETTE_PAGE
    ) == {
        "profile": "gazette",
        "category": "Feuilleton > Kunstmarkt",
        "headline": "Raubgrabungen Die wandernden Helme aus Aragonien",
        "author": "Clementine Kügler, Madrid",
        "date_published": utc(2014, 7, 11),
        "article_body": "© INTERFOTO Seit Jahren kommt es in Spanien zu Plünderungen archäologischer Funde.",
        "postings": None,
    }


def test_dates_are_parsed_in_newspaper_time_zone(spark):
    daily = scrape_single_page(spark, "http://daily.test/", DAILY_PAGE, "Europe/Vienna")
    gazette = scrape_single_page(
        spark, "http://gazette.test/", GAZETTE_PAGE, "Europe/Berlin"
    )
    assert (daily["date_published"], gazette["date_published"]) == (
        utc(2014, 7, 28, 15, 24),
        utc(2014, 7, 10, 22),
    )


@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (
            austrian_time,
            {
                "5. Jänner 2015, 08:03": utc(2015, 1, 5, 8, 3),
                "29. FEBRUAR 2016, 0:5": utc(2016, 2, 29, 0, 5),
            },
            [
                "gestern",
                "5. Januar 2015, 08:03",
                "31. April 2015, 08:03",
                "5. Mai 2015, 24:00",
                "5. Mai 2015, 8:60",
            ],
        ),
        (
            numeric_date,
            {"1.7.2014,": utc(2014, 7, 1), "1,1.07.2014": utc(2014, 7, 11)},
            ["31.02.2014", "11.07.2014, 10:00", "1.7.14", "1.1.0000", "1.7.2014\n", ""],
        ),
        (
            warc_time,
            {"2014-07-02T15:24:00.5Z": utc(2014, 7, 2, 15, 24, 0, 500_000)},
            [
                "2014-07-02T15:24:00",
                "2014-07-02T15:24:60Z",
                "2014-07-02T24:00:00Z",
                "2014-07-02T15:24:00.1234Z",
            ],
        ),
    ],
)
def test_timestamp_parsing(spark, read, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, None])
    assert evaluate_column_function(spark, read, cases) == list(cases.values())


def test_category_path(spark):
    breadcrumbs = [["", "A", "", "B"], ["A", "A"], ["", ""], [], None]
    assert evaluate_column_function(
        spark, category_path, breadcrumbs, "array<string>"
    ) == ["A >  > B", "A > A", "", None, None]


def test_parse_comment_count(spark):
    cases = {
        ("312 Postings", None): 312,
        ("Posting 1 bis 25 von 312", None): 312,
        ("1 Posting", "[57]"): 0,
        ("1.234 Postings", "[57]"): None,
        ("von 2147483648", None): None,
        (None, "[57]"): 57,
        (None, "(-2147483648)"): -(2**31),
        (None, "7"): None,
        (None, None): None,
    }
    assert evaluate_column_function(
        spark,
        lambda pair: parse_comment_count(pair[0], pair[1]),
        cases,
        "array<string>",
    ) == list(cases.values())


def test_size_label(spark):
    sizes = [0, 1023, 1024, 1048575, 1048576]
    assert evaluate_column_function(spark, size_label, sizes, "bigint") == [
        "0 B",
        "1023 B",
        "1 kB",
        "1023 kB",
        "1 MB",
    ]


def test_invalid_site_rules_are_reported(spark, caplog):
    rules = [("p", "text"), ("p > b", "text"), ("p", "attr"), ("p", "count")]
    rows = [
        dict(zip(INPUT_TABLES["site_rules"], (n, "", "field", *rule)))
        for n, rule in enumerate(rules)
    ]
    report = SiteRules(
        create_literal_df(spark, INPUT_TABLES["site_rules"], rows)
    ).report()
    assert collect_sorted_tuples(report.where("problem IS NOT NULL"), "rule_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert caplog.text.count("is unusable") == 3


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_plan_size_does_not_grow_with_site_count(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "pressvault.operators.site_rules._BROADCAST_BYTES", broadcast_bytes
    )
    hosts = ["www.s7.test", "s9999.test", "s21.s12.test", "S7.test", "s", ""]
    html = "<i id=s7>7</i><i id=s12>12"
    rule_schema = INPUT_TABLES["site_rules"]
    rows = [
        {"fetch_id": n, "url": f"http://{host}/s1", "html": html}
        for n, host in enumerate(hosts)
    ]
    pages = create_literal_df(spark, INPUT_TABLES["news_pages"], rows)
    plans = []
    for site_count in (10, 10_000):
        sites = ["", *(f"s{n}" for n in range(site_count))]
        rules = [
            (n, site, "field", f"#{site}" if site else "body", "text")
            for n, site in enumerate(sites)
        ]
        rules_df = create_literal_df(
            spark, rule_schema, (dict(zip(rule_schema, rule)) for rule in rules)
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            extracted_df = SiteRules(rules_df).apply(pages, "fetch_id")
            plans.append(get_executed_plan(extracted_df))
        longest_matches = [
            max(sorted(site for site in sites if site in host), key=len)
            for host in hosts
        ]
        expected = [
            (n, site, {"": "712", "s7": "7", "s12": "12"}.get(site))
            for n, site in enumerate(longest_matches)
        ]
        assert ("html" in get_shuffled_columns(extracted_df)) == (not broadcast_bytes)
        assert (
            collect_sorted_tuples(extracted_df, "fetch_id", "host_text", "field_value")
            == expected
        )
    assert len(plans[1]) < 1.1 * len(plans[0]) and "s9999" not in plans[1]


def test_extract_fields_raises_on_invalid_rule(spark):
    with pytest.raises(ValueError, match="unusable"):
        extract_fields(
            create_literal_df(spark, {"html": "string"}),
            {"child": ExtractionRule("p > b")},
        )


def test_rescrape_is_idempotent(spark, data_root):
    corrected_df = rescrape(read_current_records(spark, f"{data_root}/sf0.01"))
    assert corrected_df.select(explode("corrections")).count() > 0
    assert (
        rescrape(corrected_df.drop("corrections"))
        .select(explode("corrections"))
        .isEmpty()
    )
