"""CSS extraction rules as Spark expressions: parse selectors, match them against page elements and extract values.

A page is represented by its `outline` from `functions.markup`. Elements are stored in document order, so the
descendants of each form a contiguous interval. A descendant selector is therefore a chain of structural joins between
the intervals of one step and the elements of the next (Al-Khalifa et al., 2002). Both sides are already sorted within
the page's row, so each join is a linear-time merge with no shuffle.

Rules are passed as data. A single expression evaluates any number of them, and each page can have its own rule set.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, from_json, get, lit, lower, when

from pressvault.functions.fields import EXTRA_WHITESPACE_PATTERN, category_path
from pressvault.sources.tables import create_literal_df

FIRST_MATCH_MODES = ("text", "own_text", "attr")
BREADCRUMB_MODES = ("trail", "trail_rest")

# A step is `*` or a tag, plus any number of `#id`, `.class` and `[attribute=value]` conditions.
# Whitespace is the descendant combinator.
_CONDITION_PATTERN = (
    r"""([#.])([\w-]+)|\[\s*([\w:-]+)\s*=\s*("[^"]*"|'[^']*'|[^\]"']*?)\s*\]"""
)
_STEP_PATTERN = (
    rf"\G\s*+(?=\S)(\*|[A-Za-z][\w-]*+)?(?:{_CONDITION_PATTERN})*+(?:\s+|\z)"
)

_STEPS_TYPE = "array<struct<tag: string, conditions: array<struct<mark: string, name: string, value: string>>>>"
PARSED_RULE_FIELDS = {
    "rule_id": "bigint",
    "field_name": "string",
    "rule_mode": "string",
    "attr_name": "string",
    "steps": _STEPS_TYPE,
}
PARSED_RULES_TYPE = "array<struct<{}>>".format(
    ", ".join(f"{name}: {data_type}" for name, data_type in PARSED_RULE_FIELDS.items())
)


@dataclass(frozen=True)
class ExtractionRule:
    """A rule for extracting one value from a page.

    The `text`, `own_text` and `attr` modes return the first match's full text, direct text or `attr_name` attribute.
    `trail` joins the text of all matches into a category path, and `trail_rest` does the same but skips the first.
    """

    selector: str
    mode: str = "text"
    attr_name: str | None = None


def _extract_all_sql(text: str, pattern: str, group: int) -> str:
    escaped_pattern = pattern.replace("'", r"\x27")
    return f"regexp_extract_all({text}, r'(?U){escaped_pattern}', {group})"


def parse_rules(rules_df: DataFrame) -> DataFrame:
    """Parse rows of `selector`, `rule_mode` and `attr_name`, adding `steps` if valid or a `problem` message if not."""
    prefixes, identifiers, attr_names, attr_values = (
        _extract_all_sql("step", _CONDITION_PATTERN, group) for group in (1, 2, 3, 4)
    )
    conditions = f"""transform(arrays_zip({prefixes}, {identifiers}, {attr_names}, {attr_values}), parts -> struct(
        parts.`0` AS mark,
        CASE parts.`0` WHEN '#' THEN 'id' WHEN '.' THEN 'class' ELSE lower(parts.`2`) END AS name,
        parts.`1` || lower(btrim(parts.`3`, '"\\'')) AS value
    ))"""
    raw_steps, tags = (
        _extract_all_sql("selector", _STEP_PATTERN, group) for group in (0, 1)
    )
    step = f"struct(if(tag IN ('', '*'), NULL, lower(tag)) AS tag, {conditions} AS conditions)"
    validation_error = f"""CASE
        WHEN nvl(rule_mode, '') NOT IN {FIRST_MATCH_MODES + BREADCRUMB_MODES} THEN concat_ws(' ', 'unknown mode', rule_mode)
        WHEN rule_mode = 'attr' AND nvl(attr_name, '') = '' THEN 'mode attr without an attribute name'
        WHEN NOT nullif(selector, '') <=> nvl(array_join({raw_steps}, ''), '')
            THEN concat_ws(' ', 'unreadable selector', selector)
    END"""
    steps = expr(
        f"if(problem IS NULL, zip_with({raw_steps}, {tags}, (step, tag) -> {step}), NULL)"
    )
    return rules_df.withColumn("problem", expr(validation_error)).withColumns(
        {"steps": steps, "attr_name": lower("attr_name")}
    )


def build_rules_literal(
    spark: SparkSession, *profiles: Sequence[ExtractionRule]
) -> Column:
    """Build an array literal with one `PARSED_RULES_TYPE` entry per profile. Raise `ValueError` for invalid rules."""
    return from_json(
        lit(_rules_as_json(spark, tuple(map(tuple, profiles)))),
        f"array<{PARSED_RULES_TYPE}>",
    )


@lru_cache(maxsize=16)
def _rules_as_json(
    spark: SparkSession, profiles: tuple[tuple[ExtractionRule, ...], ...]
) -> str:
    schema = {
        "profile": "int",
        "selector": "string",
        "rule_mode": "string",
        "attr_name": "string",
    }
    rule_rows = [
        (profile_index, *vars(rule).values())
        for profile_index, rules in enumerate(profiles)
        for rule in rules
    ]
    parsed_df = parse_rules(
        create_literal_df(spark, schema, (dict(zip(schema, row)) for row in rule_rows))
    )
    parsed_rules = [row.asDict(recursive=True) for row in parsed_df.collect()]
    if errors := [rule["problem"] for rule in parsed_rules if rule["problem"]]:
        raise ValueError(f"A rule is unusable: {errors[0]}")
    return json.dumps(
        [
            [rule for rule in parsed_rules if rule["profile"] == profile_index]
            for profile_index in range(len(profiles))
        ]
    )


def _numbers(start: str, stop: str) -> str:
    return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"


def _interval_union_sql(starts: str, stops: str) -> str:
    """Build SQL for the sorted, distinct integers in a union of intervals. The intervals must be sorted by start.

    Pairing the n-th start with the n-th smallest stop preserves the union, so each interval only needs to be clipped
    against its predecessor.
    """
    clipped_range = _numbers("greatest(ends.starts[i], get(ends.stops, i - 1))", "stop")
    bounds = f"struct({starts} AS starts, sort_array({stops}) AS stops)"
    return f"transform(array({bounds}), ends -> flatten(transform(ends.stops, (stop, i) -> {clipped_range})))[0]"


def _select_elements_sql(page: str, steps: str) -> str:
    """Build SQL for the indices of the elements matched by the selector steps, in document order."""
    attr_value = f"{page}.elements[n].attributes[wanted.name]"
    matches_step = f"""(step.tag IS NULL OR step.tag = {page}.elements[n].tag) AND forall(step.conditions, wanted ->
        CASE wanted.mark
            WHEN '#' THEN {attr_value} = wanted.value
            WHEN '.' THEN contains({attr_value}, wanted.value) AND array_contains(split({attr_value}, r'(?U)\\s+'), wanted.value)
            ELSE lower({attr_value}) = wanted.value
        END)"""
    descendants = _interval_union_sql(
        "transform(above, n -> n + 1)",
        f"transform(above, n -> {page}.elements[n].stop)",
    )
    candidates = f"if(above IS NULL, sequence(0, array_size({page}.elements) - 1), {descendants})"
    return f"aggregate({steps}, CAST(NULL AS array<int>), (above, step) -> filter({candidates}, n -> {matches_step}))"


def _join_fragments_sql(page: str, fragment_indices: str) -> str:
    """Build SQL that concatenates text fragments, collapses each run of ASCII whitespace and trims the result."""
    text = (
        f"array_join(transform({fragment_indices}, piece -> {page}.pieces[piece]), '')"
    )
    return f"btrim(regexp_replace({text}, r'{EXTRA_WHITESPACE_PATTERN}', ' '))"


def _element_fragments_sql(element: str) -> str:
    return _numbers(f"{element}.first_piece", f"{element}.stop_piece")


def _own_fragments_sql(page: str, element_index: str) -> str:
    """Build SQL for the indices of an element's direct text fragments.

    A block can extend past the formatting element it started in, so exclude all descendants rather than just children.
    """
    descendants = _numbers(
        f"{element_index} + 1", f"{page}.elements[{element_index}].stop"
    )
    starts, stops = (
        f"transform({descendants}, m -> {page}.elements[m].{bound})"
        for bound in ("first_piece", "stop_piece")
    )
    return f"array_except({_element_fragments_sql(f'{page}.elements[{element_index}]')}, {_interval_union_sql(starts, stops)})"


def match_rules(page: str, rules: str) -> Column:
    """Return the strings that each rule matches in a page. See `extract_rule_value`.

    `page` names an outline column, and `rules` names a column of `PARSED_RULES_TYPE`.
    """
    element = f"{page}.elements[chosen]"
    value = f"""CASE rule.rule_mode
        WHEN 'attr' THEN coalesce({element}.attributes[rule.attr_name], '')
        WHEN 'own_text' THEN {_join_fragments_sql(page, _own_fragments_sql(page, "chosen"))}
        ELSE {_join_fragments_sql(page, _element_fragments_sql(element))}
    END"""
    selected_indices = f"filter({_select_elements_sql(page, 'rule.steps')}, (n, rank) -> rank = 0 OR rule.rule_mode IN {BREADCRUMB_MODES})"
    return expr(
        f"transform({rules}, rule -> transform({selected_indices}, chosen -> {value}))"
    )


def extract_rule_value(matches: Column, mode: str | Column) -> Column:
    """Reduce a rule's matches to a single value according to its mode, or null if there are no matches."""
    if isinstance(mode, Column):
        trail_case = when(mode == "trail", extract_rule_value(matches, "trail"))
        return trail_case.when(
            mode == "trail_rest", extract_rule_value(matches, "trail_rest")
        ).otherwise(get(matches, 0))
    if mode == "trail":
        return category_path(matches)
    if mode == "trail_rest":
        return category_path(F.slice(matches, 2, array_size(matches)))
    return get(matches, 0)


def extract_anchors(page: str) -> Column:
    """Return the `(href, text)` of every `a` element in the named outline column, in document order."""
    anchor = f"struct(a.attributes['href'] AS href, {_join_fragments_sql(page, _element_fragments_sql('a'))} AS text)"
    return expr(
        f"transform(filter(coalesce({page}.elements, array()), a -> a.tag = 'a'), a -> {anchor})"
    )
