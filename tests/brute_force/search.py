"""Reference in-memory search index that evaluates every search form against every document."""

import math
import re

from tests.brute_force import pages, words

GERMAN_FIELDS = ("url", "category", "headline", "article_body")


def field_length(positions):
    return sum(map(len, positions.values()))


def norm(positions):
    mantissa, exponent = math.frexp(1 / math.sqrt(field_length(positions)))
    return math.ldexp(math.floor(mantissa * 8) / 8, exponent)


def parse_date(text, *time_of_day):
    match = re.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
    return match and pages.try_build_datetime(*match.groups(), *time_of_day)


class SearchForm:
    def __init__(self, values, stop_words, groups=()):
        self.values = values
        self.words = {term for _, term in words.general(values.get("word"))}
        expanded_terms = [
            {word}.union(*(group for group in groups if word in group))
            for word in self.words
        ]
        self.alternatives = [
            {term for term in terms if " " not in term} for terms in expanded_terms
        ]
        self.phrase = words.german(values.get("headline"), stop_words)
        self.suffixes = {
            site.lower().lstrip("*") for site in values.get("sites") or [] if site
        } - {""}
        self.is_dated = bool(values.get("date_from") or values.get("date_to"))
        self.has_conditions = bool(
            self.words or self.phrase or self.suffixes or self.is_dated
        )

    def covers(self, published_at):
        if published_at is None:
            return False
        start = (
            parse_date(self.values["date_from"])
            if self.values.get("date_from")
            else published_at
        )
        end = (
            parse_date(self.values["date_to"], 23, 59, 59)
            if self.values.get("date_to")
            else published_at
        )
        return bool(start and end and start <= published_at <= end)


class Index:
    """Stores each record with an added `terms` mapping of field -> term -> positions."""

    def __init__(self, records, stop_words):
        self.stop_words = stop_words
        self.documents = [
            record | {"terms": self.analyze(record)} for record in records
        ]

    def analyze(self, record):
        tokens = {
            field_name: words.german(record.get(field_name), self.stop_words)
            for field_name in GERMAN_FIELDS
        }
        tokens |= {
            field_name: words.general(record.get(field_name))
            for field_name in ("content_type", "author")
        }
        tokens["body"] = words.general(
            record["body_text"] if "body_text" in record else pages.body_text(record)
        )
        return {
            field_name: words.positions_by_term(field_tokens)
            for field_name, field_tokens in tokens.items()
        }

    def entries(self):
        return [
            {
                "url": document["url"],
                "field_name": field_name,
                "term": term,
                "positions": positions,
            }
            | {"tf": len(positions), "field_length": length}
            for document in self.documents
            for field_name, terms in document["terms"].items()
            for length in [field_length(terms)]
            for term, positions in terms.items()
        ]

    def idf(self, field_name, term):
        return 1 + math.log(
            len(self.documents)
            / (
                1
                + sum(
                    term in document["terms"][field_name] for document in self.documents
                )
            )
        )

    def hits(self, form):
        if not self.documents:
            return
        word_weights = [
            (term, self.idf("body", term))
            for terms in form.alternatives
            for term in terms
        ]
        phrase_weight = sum(self.idf("headline", term) for _, term in form.phrase)
        weights = [
            *(weight for _, weight in word_weights),
            phrase_weight,
            *[1] * len(form.suffixes),
            form.is_dated,
        ]
        for document in self.documents:
            body, headline, url = (
                document["terms"][field_name]
                for field_name in ("body", "headline", "url")
            )
            phrase_starts = [
                {pos - offset for pos in headline.get(term, [])}
                for offset, term in form.phrase
            ]
            match_count = (
                len(set.intersection(*phrase_starts)) if phrase_starts else None
            )
            sites_matched = sum(
                any(term.endswith(suffix) for term in url) for suffix in form.suffixes
            )
            if (
                not all(terms & body.keys() for terms in form.alternatives)
                or match_count == 0
                or (form.suffixes and not sites_matched)
                or (form.is_dated and not form.covers(document["date_published"]))
            ):
                continue
            raw_score = sum(
                math.sqrt(len(body[t])) * weight**2 * norm(body)
                for t, weight in word_weights
                if t in body
            )
            raw_score += (
                math.sqrt(match_count) * phrase_weight**2 * norm(headline)
                if match_count
                else 0
            )
            raw_score += (
                sites_matched**2 / len(form.suffixes) if sites_matched else 0
            ) + form.is_dated
            yield document | {
                "form_id": form.values.get("form_id"),
                "occurrences": sum(len(body.get(term, ())) for term in form.words),
                "match_count": match_count,
                "sites_matched": sites_matched,
                "score": (
                    raw_score / math.hypot(*weights) if form.has_conditions else 1.0
                ),
            }


def in_order(hits, sort_by):
    sort_keys = {
        "size asc": lambda hit: hit["size_bytes"],
        "size desc": lambda hit: -hit["size_bytes"],
        "postings desc": lambda hit: -(hit["postings"] or 0),
    }
    sort_key = sort_keys.get(sort_by, lambda hit: -round(hit["score"], 6))
    return sorted(hits, key=lambda hit: (sort_key(hit), hit["url"]))
