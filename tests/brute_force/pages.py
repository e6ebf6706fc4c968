"""Reference HTML parsing and field extraction, built on the standard library's tokenizer."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache
from html.parser import HTMLParser
from xml.etree import ElementTree

BLOCK_TAGS = set(
    "p div h1 h2 h3 h4 h5 h6 ul ol li table article section nav aside header footer blockquote".split()
)
SPACE_SEPARATED_TAGS = BLOCK_TAGS | {"title", "tr", "td", "th"}
CHARSETS = {"utf-8", "iso-8859-1", "iso-8859-15", "windows-1252", "us-ascii"}
MONTHS = "jänner februar märz april mai juni juli august september oktober november dezember".split()

ARTICLE_SELECTOR = "[itemtype=http://schema.example/Article]"
DAILY_BREADCRUMB_SELECTOR = "[typeof=v:Breadcrumb] a[property=v:title]"
GAZETTE_BREADCRUMB_SELECTOR = (
    "[itemtype=http://vocabulary.example/Breadcrumb] [itemprop=title]"
)


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    def ancestors(self):
        return [] if self.parent is None else [self.parent, *self.parent.ancestors()]

    def descendants(self):
        return [
            node
            for child in self.children
            if isinstance(child, Node)
            for node in (child, *child.descendants())
        ]

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        inner_text = "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )
        return (
            f" {inner_text} "
            if self.tag in SPACE_SEPARATED_TAGS or self.tag == "br"
            else inner_text
        )

    def text(self):
        return normalize_whitespace(self.raw_text())

    def own_text(self):
        return normalize_whitespace(
            "".join(
                child if isinstance(child, str) else " " * (child.tag == "br")
                for child in self.children
            )
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document", {}, None)

    def close_element(self, tags, boundary_tags=()):
        for node in (self.current, *self.current.ancestors()):
            if node.tag in tags:
                self.current = node.parent
                return True
            if node.tag in boundary_tags:
                break
        return False

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self.close_element({"li"}, {"ul", "ol"})
        if tag in ("td", "th", "tr"):
            self.close_element({"tr"} if tag == "tr" else {"td", "th"}, {"table"})
        if tag in BLOCK_TAGS:
            self.close_element({"p"}, {"td", "th"})
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(node)
        if tag not in ("br", "img", "link", "meta", "hr", "input"):
            self.current = node

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag not in ("body", "html") and not self.close_element({tag}) and tag == "p":
            self.current.children.append(Node("p", {}, self.current))

    def handle_data(self, data):
        self.current.children.append(data)


def normalize_whitespace(text):
    return re.sub(r"[ \t\n\f\r]+", " ", text).strip(" ")


@cache
def parse(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def fits(node, compound_selector):
    for tag, attr_name, attr_value, prefix, identifier in re.findall(
        r"^(\w+)|\[(.*?)=(.*?)\]|([#.])([\w-]+)", compound_selector
    ):
        if (
            (tag and node.tag != tag.lower())
            or (
                attr_name
                and node.attributes.get(attr_name.lower(), "\0").lower()
                != attr_value.lower()
            )
            or (prefix == "#" and node.attributes.get("id") != identifier)
            or (
                prefix == "."
                and identifier not in node.attributes.get("class", "").split()
            )
        ):
            return False
    return True


def select(html, selector):
    def matches(node, parts):
        return fits(node, parts[-1]) and (
            len(parts) == 1
            or any(matches(ancestor, parts[:-1]) for ancestor in node.ancestors())
        )

    return (
        []
        if html is None
        else [
            node
            for node in parse(html).descendants()
            if matches(node, selector.split())
        ]
    )


def extract(html, selector, mode="text", attr_name=None):
    nodes = select(html, selector)[mode == "trail_rest" :]
    if not nodes:
        return None
    if mode.startswith("trail"):
        breadcrumbs = [node.text() for node in nodes]
        while breadcrumbs and not breadcrumbs[0]:
            breadcrumbs.pop(0)
        return " > ".join(breadcrumbs)
    return (
        nodes[0].attributes.get(attr_name.lower(), "")
        if mode == "attr"
        else getattr(nodes[0], mode)()
    )


def try_build_datetime(*parts):
    try:
        return datetime(*map(int, parts), tzinfo=UTC)
    except ValueError:
        return None


def date_text(html):
    return extract(html, f"{ARTICLE_SELECTOR} [itemprop=datePublished]")


def written_time(text):
    match = re.fullmatch(
        r"([0-9]{1,2})\. (\w+) ([0-9]{4}), ([0-9]{1,2}):([0-9]{1,2})", text or ""
    )
    if not match or match[2].lower() not in MONTHS:
        return None
    return try_build_datetime(
        match[3], MONTHS.index(match[2].lower()) + 1, match[1], match[4], match[5]
    )


def written_day(text):
    match = re.fullmatch(
        r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", (text or "").replace(",", "")
    )
    return match and try_build_datetime(*reversed(match.groups()))


def comments(html):
    """Return the page's forum layout ("old" or "new") and its posting count."""
    old_layout_text = extract(html, "#forumbarTop .info", "own_text")
    return parse_posting_count(
        old_layout_text,
        extract(html, "#weiterLesenScroll .active.light small", "own_text"),
    )


def parse_posting_count(old_layout_text, new_layout_text):
    if old_layout_text is None and new_layout_text is None:
        return None, None
    if old_layout_text is None:
        count_text = new_layout_text[1:-1]
    else:
        count_text = (
            old_layout_text.split(" ")[0]
            if " Postings" in old_layout_text
            else (
                old_layout_text.partition("von ")[2]
                if "von " in old_layout_text
                else "0"
            )
        )
    is_int32 = (
        re.fullmatch("[+-]?[0-9]+", count_text) and -(2**31) <= int(count_text) < 2**31
    )
    return "new" if old_layout_text is None else "old", (
        int(count_text) if is_int32 else None
    )


def get_host(url):
    return "".join(url.split("/")[2:3])


def scrape(url, html):
    is_gazette = "vantrapost.example.net" in get_host(url)
    return {
        "profile": "gazette" if is_gazette else "daily",
        "category": (
            extract(html, GAZETTE_BREADCRUMB_SELECTOR, "trail_rest")
            if is_gazette
            else extract(html, DAILY_BREADCRUMB_SELECTOR, "trail")
        ),
        "headline": extract(html, f"{ARTICLE_SELECTOR} [itemprop=headline]"),
        "author": extract(
            html, f"{ARTICLE_SELECTOR} [itemprop=author]" + " .caps" * is_gazette
        ),
        "date_published": (written_day if is_gazette else written_time)(
            date_text(html)
        ),
        "article_body": extract(html, f"{ARTICLE_SELECTOR} [itemprop=articleBody]"),
        "postings": None if is_gazette else comments(html)[1],
    }


def get_declared_charset(content_type):
    if content_type and content_type.startswith("text/html") and "=" in content_type:
        return content_type.partition("=")[2]
    return None


def decode_strict(payload, content_type):
    charset = (get_declared_charset(content_type) or "").lower()
    return (
        payload.decode(charset, "replace")
        if payload is not None and charset in CHARSETS
        else None
    )


def media_type(content_type):
    return (content_type or "").split(";")[0].strip().lower()


def decode_lenient(record):
    parameters = [
        part.strip().lower().partition("=")
        for part in record["content_type"].split(";")[1:]
    ]
    charset = next(
        (value.strip("\"'") for name, _, value in parameters if name == "charset"), None
    )
    return record["body"].decode(charset if charset in CHARSETS else "utf-8", "replace")


def body_text(record):
    mime_type = media_type(record["content_type"])
    if record["body"] is None:
        return None
    if mime_type == "text/html":
        return parse(decode_lenient(record)).text()
    if mime_type == "text/plain":
        return normalize_whitespace(decode_lenient(record))
    if mime_type in ("text/xml", "application/xml") or mime_type.endswith("+xml"):
        try:
            return normalize_whitespace(
                " ".join(ElementTree.fromstring(decode_lenient(record)).itertext())
            )
        except ElementTree.ParseError:
            return None
    return None


def extract_plain_pdf_text(body):
    """Extract the text of an uncompressed PDF that draws one string per line."""
    lines = re.findall(r"(?:Td|T\*) \((.*?)\) Tj", body.decode("windows-1252"))
    return normalize_whitespace(re.sub(r"\\(.)", r"\1", " ".join(lines)))


def document_text(body):
    """Return the format and extracted text of an uncompressed PDF or a Word file."""
    if body.startswith(b"%PDF"):
        return {"format": "pdf", "body_text": extract_plain_pdf_text(body)}
    xml = zipfile.ZipFile(io.BytesIO(body)).read("word/document.xml").decode()
    return {
        "format": "office",
        "body_text": normalize_whitespace(
            re.sub("<.*?>", "", xml.replace("</w:p>", " "))
        ),
    }
