"""Builders for small crawls. Every page, name and damaged byte in here is made up for the tests."""

import gzip
import io
import random
import zipfile
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pressvault.schemas import CAPTURE_COLUMNS, INPUT_TABLES
from tests.support import utc

RESPONSE_MIME_TYPE = "application/http; msgtype=response"
HTML = "text/html; charset=utf-8"
DAILY = "http://www.morlinblatt.example.org"
GAZETTE = "http://www.vantrapost.example.net"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def http_block(
    payload=b"", content_type=HTML, status="200 OK", headers=(), line_end="\r\n"
):
    lines = [
        f"HTTP/1.1 {status}",
        *([f"Content-Type: {content_type}"] if content_type else []),
        *headers,
        "",
        "",
    ]
    return line_end.join(lines).encode() + (
        payload.encode() if isinstance(payload, str) else payload
    )


def warc_record(url, block, date="2014-07-02T15:24:00Z", mime=RESPONSE_MIME_TYPE):
    fields = {
        "WARC-Type": "response",
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "Content-Type": mime,
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.0\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def gzip_records(*records):
    return b"".join(gzip.compress(record, mtime=0) for record in records)


def article_page(text, headline="Titel", date="5. März 2014, 08:03", extra_html=""):
    return (
        f'<html lang="de"><head><title>Blatt</title></head><body><div itemtype="http://schema.example/Article">'
        f'<h1 itemprop="headline">{headline}</h1><span itemprop="datePublished" content="x&amp;y">{date}</span>'
        f'<span itemprop="author">Von <span class="caps">Redaktion</span></span>'
        f'<div itemprop="articleBody"><p>{text}</div></div>{extra_html}</body></html>'
    )


def capture(index, day, size, article=None, postings=None, url="u", **overrides):
    return dict.fromkeys(CAPTURE_COLUMNS) | {
        "url": url,
        "batch_id": 1,
        "source_file": "f",
        "record_index": index,
        "capture_ts": utc(2014, 1, 1) + timedelta(days=day),
        "size_bytes": size,
        "article_body": article,
        "postings": postings,
        **overrides,
    }


def crawl(directory, name, *responses):
    """Write (url, block) pairs to a gzipped WARC file, with capture dates on consecutive days."""
    directory.mkdir(parents=True, exist_ok=True)
    records = [
        warc_record(url, block, f"2014-07-{day:02d}T00:00:00Z")
        for day, (url, block) in enumerate(responses, 1)
    ]
    (directory / f"{name}.warc.gz").write_bytes(gzip_records(*records))
    return str(directory)


def pdf(content):
    return (
        b"%PDF-1.4\n5 0 obj\n<<>>\nstream\n" + content + b"\nendstream\nendobj\n%%EOF\n"
    )


def office_package(contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part, xml in contents.items():
            archive.writestr(part, xml)
    return buffer.getvalue()


def office_file(xml, part="word/document.xml"):
    return office_package({part: xml})


def write_tables(directory, tables):
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in INPUT_TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


class EdgeCaseCrawl:
    """Generate input tables with frequent ties, nulls, duplicates and near matches, skewed so one URL has a third of the rows."""

    WORDS = (
        "Stadt Städte stadtrat Haus Häuser Haeuser Rathaus hals h𝐚us Wasser Wetter Streit um über die neue Brücke "
        "Bruecken Wahl Wahl Straße Märkte Quelle Reisen the ponies archive's İstanbul ΟΔΟΣ z.B. 3,5 a_b 𝐚𝐛en"
    ).split()
    URLS = [
        *[f"{DAILY}/"] * 14,
        *(
            f"{host}/{path}"
            for host in (DAILY, GAZETTE)
            for path in "a b c d e f g h ä 😀".split()
        ),
        f"{GAZETTE}/",
        "https://WWW.Example.COM:8080/",
        "http://example.org/vantrapost.example.net",
        "http://alt.notizen.example.com/x",
        f"{DAILY}/{'lang' * 600}",
        "about:leer",
        "?",
    ]
    TYPES = [
        *[HTML] * 9,
        "text/html",
        'text/html; charset="utf-8"',
        "Text/HTML; Charset=ISO-8859-1",
        None,
    ]
    TYPES += [
        "text/html;charset=windows-1252",
        "text/html; charset=unbekannt",
        "image/png",
        "text/plain",
        "text/xml",
    ]

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def text(self, max_words=12):
        words = self.random.choices(self.WORDS, k=self.random.randint(0, max_words))
        return " ".join(words) + self.pick(
            "", "", "", " Wahl, Wahl Wahl", f" {'x' * 256} Wasser", " é"
        )

    def time(self):
        return utc(2014, 2, 4) + timedelta(
            days=self.pick(-200, -1, 0, 0, 1, 54), milliseconds=self.pick(0, 0, -500)
        )

    def page(self):
        hrefs = [*self.URLS, "/a", " /b#oben ", "//elsewhere", "c.html", "/fehlt"]
        links = "".join(
            f'<li><a href="{href}">{self.text(2)}</a>'
            for href in self.random.choices(hrefs, k=3)
        )
        breadcrumbs = self.random.choices(
            ["", "Reisen", "Sport", "Politik"], k=self.pick(0, 1, 3)
        )
        extra_html = (
            f"<nav><ul>{links}</ul></nav><script>let a = '<p>Haus';</script><!-- <p>Stadt --></p>"
            + "".join(
                f'<i typeof="v:Breadcrumb"><A PROPERTY="V:title">{breadcrumb}</A></i>'
                for breadcrumb in breadcrumbs
            )
            + f'<ul itemtype="http://vocabulary.example/Breadcrumb">{"<li itemprop=title>".join(["", *breadcrumbs])}</ul>'
            + self.pick(
                "", '<p id="forumbarTop"><b class="info">{}<a>x</a></b></p>'
            ).format(
                self.pick(
                    "12 Postings",
                    "1 Posting",
                    "1.234 Postings",
                    "1 bis 9 von 31",
                    "von 99999999999",
                )
            )
            + f'<p id="weiterLesenScroll"><b class="light active"><small>{self.pick("[7]", "(-2)", "")}</small></b>'
        )
        date = self.pick(
            "5. JÄNNER 2014, 8:3",
            "5. Januar 2014, 08:03",
            "30.03.2014,",
            "31.02.2014",
            "1.7.2014",
        )
        article = article_page(
            self.pick("Haus", "", self.text(), self.text()),
            self.text(4),
            date,
            extra_html,
        )
        return self.pick(
            *[article] * 6,
            f"<html><body>{extra_html}",
            "<html><a>Haus<b/>Stadt</a></html>",
        )

    def record(self):
        return {
            "capture_ts": self.time(),
            "content_type": self.pick(*self.TYPES),
            "size_bytes": self.pick(0, 1023, 1024, 2048, 1 << 20),
            "category": self.pick(
                None, "", "Reisen > Inseln", "Sport", "Sport >  > Ski"
            ),
            "headline": self.pick(
                None, "", "Streit über Wasser", "Wahl Wahl Wahl", self.text(4)
            ),
            "author": self.pick(None, "", "Redaktion", "redaktion", "A. Muster"),
            "date_published": self.pick(
                None, self.time(), self.time(), utc(1969, 12, 31), utc(2099, 1, 1)
            ),
            "article_body": self.pick(
                None, None, None, "", "Haus", "Stadt Haus", self.text(), self.text()
            ),
            "postings": self.pick(None, 0, 3, 20, 45, -1),
        }

    def with_repeats(self, rows):
        return self.random.sample(rows + rows[:9] + rows[:1] * 20, len(rows) + 29)

    def arrival(self, record_index):
        batch_id = self.pick(2, 3, 10)
        file_prefix = self.pick("a", "B", "😀", "ｚ")
        return {
            "batch_id": batch_id,
            "source_file": f"{file_prefix}{batch_id}",
            "record_index": record_index,
        }

    def captures(self):
        rows = [
            {
                "url": self.pick("", *self.URLS),
                **self.arrival(record_index),
                **self.record(),
            }
            | self.pick(
                *[{}] * 20,
                {"url": None},
                {"capture_ts": None},
                {"size_bytes": None, "url": None},
            )
            for record_index in range(500)
        ]
        return self.with_repeats(rows)

    def stored_versions(self):
        keys = {(self.pick(*self.URLS), self.random.randint(0, 90)) for _ in range(100)}
        bodies = {
            key: self.pick(None, b"", *[self.page().encode()] * 9)
            for key in sorted(keys)
        }
        bodies[f"{DAILY}/liste", 1] = office_file(
            "<w:body><w:p>Ha<w:t>us</w:t></w:p><w:p>Stadt</w:p></w:body>"
        )
        bodies[f"{DAILY}/beilage", 1] = pdf(
            rb"BT 0 0 Td (Haus \(am\) Wasser) Tj T* (Stadt) Tj ET"
        )
        rows = [
            {"url": url, "version_no": n, "body": body, **self.record()}
            for (url, n), body in bodies.items()
        ]
        return self.random.sample(rows, len(rows))

    def response(self):
        location = self.pick("Location: {} ", "location:{}").format(
            self.pick("/a", "/b", "/fort", *self.URLS)
        )
        block = http_block(
            self.pick(
                b"",
                b"\xff\n\n",
                b"\xfe\n\n",
                b"WARC/1.0\r\n\r\n",
                self.page(),
                self.page(),
                self.page(),
            ),
            self.pick(*self.TYPES),
            self.pick("200 OK", "404", "301 Moved", "302", "308 x", "2000 x"),
            self.pick(
                [],
                [location],
                [location],
                ["content-type: text/html"],
                [f"Content-Type: {HTML}"],
            ),
            self.pick("\r\n", "\r\n", "\n"),
        )
        dates = [
            f"2014-07-0{day}T15:24:00{fraction}Z"
            for day in "1234"
            for fraction in ("", "", ".5")
        ]
        return {
            "url": self.pick(None, "", *self.URLS),
            "block": self.pick(block[:9], b"\r\nx", *[block] * 20),
            "date": self.pick(None, "2014-02-30T00:00:00Z", *dates * 2),
            "mime": self.pick(
                None, "application/http;msgtype=response", *[RESPONSE_MIME_TYPE] * 15
            ),
        }

    def warc_records(self):
        rows = []
        for record_index in range(250):
            row = self.response()
            row |= {
                "warc_date": row["date"],
                "declared_length": len(row["block"]),
                **self.arrival(record_index),
            }
            rows.append(
                row
                | self.pick(
                    *[{}] * 30,
                    {"block": None},
                    {"declared_length": 5},
                    {"declared_length": None},
                )
            )
        return self.with_repeats(rows)

    def archive_files(self):
        def make_records(count):
            return [warc_record(**self.response()) for _ in range(count)]

        duplicate_archive = gzip_records(*make_records(15))
        files = {
            (2, "b 50%25+ä.warc.gz"): duplicate_archive,
            (2, "a.warc"): b"".join(make_records(15)),
            (2, "cut.warc.gz"): gzip_records(*make_records(10))[:-60],
            (2, "empty.warc.gz"): b"",
            (3, "crawl.log"): b"done",
            (3, "unfinished.warc.gz.open"): duplicate_archive,
            (10, "again.warc.gz"): duplicate_archive,
            (10, "one-member.warc.gz"): gzip_records(b"".join(make_records(40))),
            (10, "junk.warc.gz"): gzip_records(*make_records(5))
            + b"junk"
            + gzip_records(*make_records(2)),
        }
        return [
            {
                "batch_id": batch_id,
                "file_name": name,
                "file_bytes": content,
                "modified_at": self.time(),
            }
            for (batch_id, name), content in files.items()
        ]

    def search_forms(self):
        sites = [
            "*morlinblatt.example.org",
            "**EXAMPLE.ORG",
            "*vantrapost.example.net",
            "*",
            None,
            "a",
        ]
        dates = [
            *[None, ""] * 5,
            "2014-02-03",
            "2014-02-04",
            "1960-01-01",
            "2014-02-30",
            "4.2.2014",
        ]
        return [
            {
                "form_id": form_id,
                "word": self.pick(
                    None, "", "?!", "", "Haus haus", "STADT Wasser", "Ort", self.text(1)
                ),
                "headline": self.pick(
                    None,
                    "",
                    "",
                    "die",
                    "",
                    "Streit um Wasser",
                    "die Wahl Wahl",
                    self.text(1),
                ),
                "sites": self.pick(None, [], self.random.choices(sites, k=2)),
                "date_from": self.pick(*dates),
                "date_to": self.pick(*dates),
                "sort_by": self.pick(
                    None, "", "size asc", "size desc", "postings desc", "anders"
                ),
                "first_hit": self.pick(-5, 0, 0, 3, 10, 2**31 - 1),
            }
            for form_id in range(120)
        ]

    def news_page(self, fetch_id):
        url = self.pick(*self.URLS)
        return {
            "fetch_id": fetch_id,
            "url": url,
            "html": self.pick(None, "", "nur Text", *[self.page()] * 12),
        }

    def web_page(self, page_id):
        html = f"<article><h1>{self.text(2)}</h1><p><b>the {self.text()}<br>x</article><footer>&copy;"
        return {
            "page_id": page_id,
            "url": self.pick(None, *self.URLS),
            "html": self.pick(None, html, html, html),
        }

    def document(self, doc_id):
        text = self.pick(None, "", *[self.text(30)] * 4)
        return {
            "doc_id": doc_id,
            "text": text,
            "lang": self.pick(None, "de", "en", "EN"),
        }

    def request(self, request_id, verb):
        url = self.pick(
            f"{DAILY}/A", *(self.URLS[14:] if verb == "delete" else self.URLS)
        )
        field_names = self.pick(
            None,
            [],
            [None],
            ["headline", "headline", "Author"],
            ["postings", None, "size_bytes"],
        )
        return {
            "request_id": request_id,
            "verb": verb,
            "url": url,
            "field_names": field_names,
        }

    def tables(self):
        rules = [
            ("", "headline", "[itemprop=headline]", "text", None),
            ("", "path", "[typeof=v:breadcrumb] a", "trail", None),
            ("example.org", "rest", "ul [itemprop=title]", "trail_rest", None),
            ("example.org", "child", "ul > li", "text", None),
            ("morlinblatt", "never", "h1", "text", None),
            ("www.vantrapost", "byline", "*[itemprop=author]", "own_text", None),
            ("www.vantrapost", "link", "nav a", "attr", "HREF"),
            ("www.vantrapost", "nameless", "nav a", "attr", None),
            ("www.vantrapost", "other", "nav a", "count", None),
            ("www.vantrapost", "article_body", "[itemprop=articleBody]", "text", None),
            ("www.vantrapost", "article_body", "h1", "text", None),
            ("www.vantrapost", "author", "a > b", "text", None),
            ("www.vantrapost", "author", "[itemprop=author]", "text", None),
            ("example.org", "date_text", "[itemprop=datePublished]", "text", None),
            ("example.org", "category", "span", "trail_rest", None),
        ]
        word_lists = {
            "stop_de": "um ÜBER die die",
            "stop_en": "The",
            "protected_en": "Ponies",
        }
        synonym_groups = [
            ["Stadt", "Ort", "stadt"],
            ["Ort", "alter Markt", "Quelle"],
            ["Haus", "Häuser"],
        ]
        verbs = ["get"] * 40 + ["body"] * 30 + ["delete"] * 6
        return {
            "archive_files": self.archive_files(),
            "warc_records": self.warc_records(),
            "captures": self.captures(),
            "stored_versions": self.stored_versions(),
            "search_forms": self.search_forms(),
            "news_pages": list(map(self.news_page, range(80))),
            "pages": list(map(self.web_page, range(80))),
            "documents": list(map(self.document, range(40))),
            "record_requests": [
                self.request(request_id, verb) for request_id, verb in enumerate(verbs)
            ],
            "site_rules": [
                dict(zip(INPUT_TABLES["site_rules"], (n, *rule)))
                for n, rule in enumerate(rules)
            ],
            "word_lists": [
                {"list_name": name, "word": word}
                for name, text in word_lists.items()
                for word in text.split()
            ],
            "synonym_groups": [
                {"group_id": n, "word": word}
                for n, group in enumerate(synonym_groups)
                for word in group
            ],
        }
