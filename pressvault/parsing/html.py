"""A lenient HTML parser that infers omitted tags the way browsers do.

No DOM tree is built. A page is a list of text fragments and a list of elements in document order, and each element
stores the index range it spans in both lists. Unlike a browser, the parser neither moves misplaced content out of
tables (foster parenting) nor reopens formatting elements that were closed by a block element.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.entities import html5
from operator import attrgetter


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")

# Elements whose start and end act as word boundaries.
_SPACE_SEPARATED_TAGS = _HEADING_TAGS | _tag_set(
    "title p div ul ol li table tr td th article section nav aside header footer blockquote"
)

# Element categories from the parsing rules of the HTML standard.
_VOID_TAGS = _tag_set(
    "area base basefont br col embed frame hr img input keygen link meta param source track wbr"
)
_HEAD_TAGS = _tag_set("base head html link meta noscript script style template title")
_VISIBLE_RAW_TEXT_TAGS = _tag_set("textarea title")
_RAW_TEXT_TAGS = _VISIBLE_RAW_TEXT_TAGS | _tag_set(
    "iframe noembed noframes script style"
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul"
)
_SCOPE_TAGS = _tag_set("applet caption marquee object table td template th")
_ROW_GROUP_TAGS = _tag_set("table tbody tfoot thead")
_TABLE_PARENTS = {
    **dict.fromkeys(
        ("caption", "colgroup", "tbody", "tfoot", "thead"), _tag_set("table")
    ),
    **dict.fromkeys(("td", "th"), _ROW_GROUP_TAGS | {"tr"}),
    "tr": _ROW_GROUP_TAGS,
}
_SPECIAL_TAGS = (
    _PARAGRAPH_CLOSING_TAGS
    | _SCOPE_TAGS
    | frozenset(_TABLE_PARENTS)
    | _tag_set("button noscript select")
)
_IMPLICITLY_CLOSED_ITEMS = {
    "li": _tag_set("li"),
    "dd": _tag_set("dd dt"),
    "dt": _tag_set("dd dt"),
    "option": _tag_set("option"),
}
_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - _tag_set("address div p")

# Scope boundaries per end tag: the search for a matching open element stops at any of these elements.
_END_TAG_SCOPES = {
    **dict.fromkeys(_SPECIAL_TAGS | _FORMATTING_TAGS, _SCOPE_TAGS),
    **dict.fromkeys((*_TABLE_PARENTS, "table"), _tag_set("table")),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _SCOPE_TAGS | {"button"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
_TEXT_AND_TAG_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?]|/.))*+)
    (?: <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>
      | <!--(?:-?>|.*?--!?>)
      | <(?:!(?!--)|\?|/(?![a-z]))[^>]*+>
      | .*  # a tag or comment that the page ends in
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_SCRIPT_MARKER_RE = re.compile(
    r"<!(?=--)|-->|</?script(?=[\s/>])", re.ASCII | re.IGNORECASE
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY_RE = re.compile(r"&#\w+;?|&(\w++;|\w++(?!=))", re.ASCII)
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


def _decode_text(text: str) -> str:
    """Decode the HTML entities in text.

    Overlong numeric entities are truncated first, because `unescape` fails on thousands of digits. The truncated
    values are still out of range.
    """
    return unescape(
        _LONG_NUMERIC_ENTITY_RE.sub(r"&#\1", text) if "&#" in text else text
    )


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value. Named entities must match in full, which keeps `?a=1&copy=2` intact."""
    return (
        _decode_text(entity[0])
        if entity[1] is None or entity[1] in html5
        else entity[0]
    )


def _find_raw_text_end(html: str, start: int, tag: str) -> int:
    """Return the offset where a raw text element's content ends. Inside `<!--`, a script may contain a nested script."""
    if tag != "script":
        return _RAW_TEXT_END_RES[tag].search(html, start).start()
    in_comment = in_nested_script = False
    for marker in _SCRIPT_MARKER_RE.finditer(html, start):
        if marker[0] in ("<!", "-->"):
            in_comment = marker[0] == "<!"
            in_nested_script &= in_comment
        elif marker[0][1] != "/":
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return marker.start()
    return len(html)


def parse_attributes(markup: str) -> list[tuple[str, str]]:
    """Parse a start tag's attributes into (lowercase name, decoded value) pairs, keeping the first of any duplicates."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(markup):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ATTRIBUTE_ENTITY_RE.sub(_decode_attribute_entity, value)
        attributes.setdefault(name.lower(), value)
    return list(attributes.items())


class Element:
    """An HTML element, with descendants `elements[index + 1 : stop]` and text `pieces[first_piece:stop_piece]`."""

    __slots__ = ("tag", "markup", "index", "stop", "first_piece", "stop_piece")

    def __init__(self, tag: str, markup: str, index: int, first_piece: int):
        self.tag = tag
        self.markup = markup
        self.index = index
        self.first_piece = first_piece

    def row(self) -> tuple:
        attributes = parse_attributes(self.markup) if self.markup else []
        return self.tag, attributes, self.stop, self.first_piece, self.stop_piece


class Page:
    """A parsed HTML page."""

    def __init__(self, html: str):
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self._open: list[Element] = []
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._template_depth = 0
        self._body: Element | None = None
        self._push("html")
        self._push("head")
        position = 0
        while position < len(html):
            position = self._read_markup(html, position)
        self._close_from(0)

    def _read_markup(self, html: str, start: int) -> int:
        """Parse from `start` through the content of the next raw text element, and return the offset to resume at."""
        for token in _TEXT_AND_TAG_RE.finditer(html, start):
            text, slash, tag, markup = token.groups("")
            tag = tag.lower()
            # Skip <template> content, which is not part of the document.
            if not self._template_depth:
                if text:
                    if self._body is None and not text.isspace():
                        self._enter_body()
                    self.pieces.append(_decode_text(text) if "&" in text else text)
                if slash:
                    self._end(tag)
                elif tag:
                    self._start(tag, markup)
            if tag == "template":
                self._template_depth = max(
                    0,
                    self._template_depth
                    + (-1 if slash else not self._closes_itself(markup)),
                )
            elif (
                tag in _RAW_TEXT_TAGS and not slash and not self._closes_itself(markup)
            ):
                raw_text_end = _find_raw_text_end(html, token.end(), tag)
                if tag in _VISIBLE_RAW_TEXT_TAGS and not self._template_depth:
                    self.pieces.append(_decode_text(html[token.end() : raw_text_end]))
                return raw_text_end
        return len(html)

    def _closes_itself(self, markup: str) -> bool:
        """Return whether a tag is self-closing. `/>` only closes an element inside SVG or MathML."""
        return markup.endswith("/") and bool(
            self._open_by_tag["svg"] or self._open_by_tag["math"]
        )

    def _push(self, tag: str, markup: str = "") -> Element:
        element = Element(tag, markup, len(self.elements), len(self.pieces))
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element.index)
        if tag in _SPACE_SEPARATED_TAGS:
            self.pieces.append(" ")
        return element

    def _close(self, depth: int = -1) -> None:
        element = self._open.pop(depth)
        self._open_by_tag[element.tag].pop()
        if element.tag in _SPACE_SEPARATED_TAGS:
            self.pieces.append(" ")
        element.stop, element.stop_piece = len(self.elements), len(self.pieces)

    def _close_from(self, depth: int | None) -> None:
        while depth is not None and len(self._open) > depth:
            self._close()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the index of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [indexes[-1] for indexes in map(self._open_by_tag.get, tags) if indexes],
            default=0,
        )

    def _depth_of(
        self, tags: frozenset[str] | tuple[str], scope: frozenset[str]
    ) -> int | None:
        """Return the stack depth of the innermost open element in the body that matches `tags`.

        Returns None if there is no match, or if a `scope` element is open inside it.
        """
        index = self._innermost(tags)
        if (
            index <= self._open[1].index
            or index != self._open[-1].index
            and index < self._innermost(scope)
        ):
            return None
        return bisect_left(self._open, index, key=attrgetter("index"))

    def _enter_body(self) -> None:
        self._close_from(1)
        self._body = self._push("body")

    def _start(self, tag: str, markup: str) -> None:
        if self._body is None and tag not in _HEAD_TAGS:
            self._enter_body()
        if tag in ("html", "head", "body"):
            (self._body if tag == "body" else self.elements[tag == "head"]).markup += (
                " " + markup
            )
        elif tag in _TABLE_PARENTS:
            self._start_table_part(tag, markup)
        else:
            self._imply_end_tags(tag)
            if tag == "br":
                self.pieces.append(" ")
            self._push(tag, markup)
            if tag in _VOID_TAGS or tag == "template" or self._closes_itself(markup):
                self._close()

    def _imply_end_tags(self, tag: str) -> None:
        if tag in _IMPLICITLY_CLOSED_ITEMS:
            self._close_from(
                self._depth_of(_IMPLICITLY_CLOSED_ITEMS[tag], _ITEM_SCOPE_TAGS)
            )
        if tag in _PARAGRAPH_CLOSING_TAGS:
            if self._open_by_tag["p"]:
                self._close_from(self._depth_of(("p",), _END_TAG_SCOPES["p"]))
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._close()
        elif tag == "a" and self._open_by_tag["a"]:
            self._end("a")

    def _start_table_part(self, tag: str, markup: str) -> None:
        if self._open_by_tag["table"]:
            self._close_from(self._depth_of(_TABLE_PARENTS[tag], frozenset()) + 1)
            if tag in ("tr", "td", "th") and self._open[-1].tag == "table":
                self._push("tbody")
            if tag in ("td", "th") and self._open[-1].tag != "tr":
                self._push("tr")
            self._push(tag, markup)

    def _end(self, tag: str) -> None:
        if self._open[-1].tag == tag and len(self._open) > 2:
            self._close()
            return
        depth = self._depth_of(
            _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
            _END_TAG_SCOPES.get(tag, _SPECIAL_TAGS),
        )
        if depth is None:
            if tag in ("br", "p"):
                self._start(tag, "")
                self._close_from(len(self._open) - (tag == "p"))
        elif (
            tag in _FORMATTING_TAGS
            and self._innermost(_SPECIAL_TAGS) > self._open[depth].index
        ):
            self._close(depth)
        else:
            self._close_from(depth)
