"""Detect each file's licence from its own notice, falling back to the nearest ancestor directory's licence file.

A *notice* is any line, sentence or paragraph anywhere in a file, or the full text of a file whose name marks it as a
licence file. Notices that overlap too little with every template to match are pruned first (see `license_notices`).
The span of consecutive lines or sentences most similar to a template is also a notice, so a header is compared as a
whole regardless of blank lines in or around it.

Notices and templates are sparse TF-IDF vectors of unigrams and bigrams, and their cosine similarity is computed by
joining on terms. IDF weights come from the templates only, so a file's score does not depend on the rest of the input.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    unhex,
    when,
    xxhash64,
)

from pressvault.llm.license_notices import LICENSE_STATEMENT_WORDS, WORD, NoticeFinder
from pressvault.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pressvault.llm.tables import (
    repartition_small_input,
    materialize_with_cleanup,
    join_lookup_table,
    valid_text,
    working_tables,
)
from pressvault.operators.frames import aggregate, union_all
from pressvault.parsing.arrays import to_python_list
from pressvault.scratch import Materializer
from pressvault.sources.tables import create_literal_df

# The SPDX value for a licence that is present but could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"

# Matches file names such as `LICENSE`, `COPYING.lib` and `LICENSE-APACHE-2.0.txt`, but not `license-check.py`.
_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying|copyright)(?:-[^/.]*+(?:\.[0-9][^/.]*+)*+)?"
    r"(?:\.(?:txt|md|rst|lesser|lib))?\z"
)
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*+([(\w][\w.+()-]*+(?: (?:AND|OR|WITH) [\w.+()-]++)*+)"
# Matches a "licensed under" statement, unless the line goes on to refer to a licence file.
_LICENSED_UNDER_PATTERN = (
    r"ed under(?<=[Ll]icen[cs]ed under)\b(?!.{0,120}(?:LICEN[CS]E|COPYING))"
)

# Templates up to this many words are treated as licence names. A notice that negates a name does not match it.
_MAX_NAME_WORDS = 12
_NEGATION_WORDS = ("neither", "never", "no", "nor", "not")
# Captures the version suffix of a licence identifier, without any trailing `.0`.
_VERSION_PATTERN = r"-([0-9]+(?:\.[1-9])?)(?:\.0)?\z"

_MAX_TEMPLATE_CHARACTERS = 8 << 20


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Detect licences, returning `doc_id`, `path`, `license`, `cosine` and `declared_in` for each input row.

    `files` must have `doc_id`, `path` and `text` columns, and `templates` maps each licence to its template texts. A
    notice matches the template with the highest cosine similarity, provided that the similarity is at least
    `min_cosine`, the notice contains the template's version number, and it does not negate the licence it names. If a
    file has several matches, the one with the most matching text is used. Outside licence files, a single-word sentence
    is a notice only if the file contains every word of its template.

    A file whose declared licence matches no template never inherits one. It gets the expression in its SPDX tag, or
    otherwise `UNKNOWN_LICENSE`, with a null cosine; if it is a licence file, other files inherit that value. Outside
    licence files, "All rights reserved" is used only as a last resort. `declared_in` is the path of the licence file
    that the licence is inherited from, or null if the file declares its own. Paths are split on `/` and should start
    with the repository name.

    Ties are broken by licence and path in code point order. A file with null or empty text can only inherit a licence,
    and one with a null path cannot inherit. If no licence is declared or inherited, all three result columns are null.
    Texts are never truncated. Ids may be null, duplicate rows produce duplicate results, other columns are ignored, and
    empty input produces empty output.
    """
    template_rows = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in set(texts)
    ]
    if sum(len(row["text"]) for row in template_rows) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError("The templates are too large to broadcast.")
    spark = files.sparkSession
    with working_tables(spark) as scratch:
        templates_df = create_literal_df(
            spark, {"license": "string", "text": "string"}, template_rows
        )
        vocabulary = scratch(_build_vocabulary(templates_df, len(template_rows)))
        entries = vocabulary.selectExpr("term", "idf", "inline(uses)")
        entries = entries.selectExpr("template", "term", "n", "idf", "weight / length")
        finder = NoticeFinder(
            entries.toLocalIterator(),
            min_cosine,
            unknown_idf=1 + math.log(len(template_rows) + 1),
        )

        is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
        prepared_files = repartition_small_input(
            files.select("doc_id", "path", "text")
        ).select(
            "doc_id",
            "path",
            regexp_extract("path", r"(?s)^.*/", 0).alias("directory"),
            is_license_file.alias("is_license_file"),
            valid_text(),
        )
        parsed_files = prepared_files.withColumns(
            {
                "notices": _extract_notices(finder),
                "serial": monotonically_increasing_id(),
            }
        )
        parsed_files = scratch(
            parsed_files.withColumn("declared", _extract_declared_license()).drop(
                "text"
            )
        )

        file_notices = parsed_files.selectExpr(
            "serial", "explode(notices) AS text"
        ).withColumn("notice", unhex(md5("text")))
        distinct_notices = scratch(
            aggregate(file_notices.groupBy("notice", "text"), n_rows="count(*)")
        )
        matches = scratch(
            _match_templates(
                distinct_notices, vocabulary, len(template_rows), min_cosine
            )
        )
        matches_by_file = join_lookup_table(
            file_notices.drop("text"), matches, ["notice"], ["serial"]
        ).groupBy("serial")
        rank_expr = f"struct(license = '{ALL_RIGHTS_RESERVED}' AS is_vague, -evidence AS rank, license, cosine)"
        best_matches = aggregate(matches_by_file, best=f"min({rank_expr})")
        scanned_files = scratch(
            _add_own_license(
                parsed_files.drop("notices").join(best_matches, "serial", "left")
            )
        )

        files_with_path = scanned_files.where("path IS NOT NULL")
        directory_licenses = scratch(
            _resolve_directory_licenses(scanned_files, scratch)
        )
        resolved = join_lookup_table(
            files_with_path, directory_licenses, ["directory"], ["serial"], "left"
        )
        resolved = union_all([resolved, scanned_files.where("path IS NULL")])
        result_exprs = [
            f"coalesce(own, inherited.own, best).{name} AS {name}"
            for name in ("license", "cosine")
        ]
        return keep(
            resolved.selectExpr(
                "doc_id",
                "path",
                *result_exprs,
                "nvl2(own, NULL, inherited.path) AS declared_in",
            )
        )


def _extract_declared_license() -> Column:
    """Extract the explicitly declared licence, if any, as a fallback for when no template matches."""

    def extract_first(substring: str, pattern: str, group: int) -> Column:
        return when(
            col("text").contains(substring),
            get(regexp_extract_all("text", lit(pattern), group), 0),
        )

    fallback = when(
        extract_first("ed under", _LICENSED_UNDER_PATTERN, 0).isNotNull(),
        UNKNOWN_LICENSE,
    )
    return coalesce(extract_first("SPDX-", _SPDX_TAG_PATTERN, 1), fallback)


def _add_own_license(files: DataFrame) -> DataFrame:
    """Add the `own` column: the file's non-inherited licence, derived from its `best` match and `declared` licence."""
    unmatched_sql = "struct(true AS is_vague, 0D AS rank, {} AS license, double(NULL) AS cosine)".format
    own_license_expr = f"""CASE
        WHEN NOT best.is_vague THEN best
        WHEN declared IS NOT NULL THEN {unmatched_sql("declared")}
        WHEN is_license_file THEN coalesce(best, {unmatched_sql(repr(UNKNOWN_LICENSE))})
    END"""
    return files.withColumn("own", expr(own_license_expr)).drop("declared")


def _extract_notices(finder: NoticeFinder) -> Column:
    def find_notices(texts: pa.Array, license_file_flags: pa.Array) -> pa.Array:
        notices = map(
            finder.notices, to_python_list(texts), license_file_flags.to_pylist()
        )
        return pa.array(list(notices), pa.list_(pa.string()))

    return arrow_udf(find_notices, "array<string>")("text", "is_license_file")


def _compute_term_frequencies(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the count `n` and sublinear term frequency `tf` of each unigram and bigram in `text`."""
    normalized = replace(lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(normalized, lit(WORD), 0)
    tokenized = texts.withColumn(
        "words",
        F.filter(words, lambda word: ~word.isin(sorted(LICENSE_STATEMENT_WORDS))),
    )
    bigrams_expr = "transform(words, (word, n) -> word || ' ' || get(words, n + 1))"
    terms = tokenized.selectExpr(
        *key_cols, f"explode(concat(words, {bigrams_expr})) AS term"
    ).where("term IS NOT NULL")
    return aggregate(
        terms.groupBy(*key_cols, "term"), tf="1 + ln(count(*))", n="count(*)"
    )


def _idf_sql(n_templates: int, doc_freq_expr: str) -> str:
    return f"1 + ln({n_templates + 1:d} / ({doc_freq_expr} + 1))"


def _build_vocabulary(templates_df: DataFrame, n_templates: int) -> DataFrame:
    """Build an inverted index of the templates, with each `term`, its `idf` and its postings list (`uses`)."""
    entries = _compute_term_frequencies(
        templates_df.withColumn("template", xxhash64("license", "text")),
        ["license", "template"],
    )
    with_idf = entries.withColumn(
        "idf", expr(_idf_sql(n_templates, "count(*) OVER (PARTITION BY term)"))
    )
    version_expr = f"regexp_extract(license, r'{_VERSION_PATTERN}')"
    postings = with_idf.selectExpr(
        "*", f"term IN ({version_expr}, {version_expr} || '.0') AS is_version"
    ).selectExpr(
        "*",
        "sqrt(sum(power(tf * idf, 2)) OVER (PARTITION BY template)) AS length",
        "bool_or(is_version) OVER (PARTITION BY template) AS has_version",
        f"sum(n) OVER (PARTITION BY template) < {2 * _MAX_NAME_WORDS} AS is_name",
    )
    posting_expr = "struct(license, template, length, is_version, has_version, is_name, n, tf * idf AS weight)"
    return aggregate(
        postings.groupBy("term", "idf"), uses=f"collect_list({posting_expr})"
    )


def _match_templates(
    notices: DataFrame, vocabulary: DataFrame, n_templates: int, min_cosine: float
) -> DataFrame:
    """Return the best `license`, `cosine` and `evidence` (cosine times template norm) for each matching notice."""
    # Partition by notice so that its terms stay in one task. Out-of-vocabulary terms get the maximum IDF, which lowers
    # the notice's similarity.
    key_cols = ["notice", "n_rows"]
    terms = _compute_term_frequencies(notices.repartition("notice"), key_cols).join(
        broadcast(vocabulary), "term", "left"
    )
    tfidf_expr = f"tf * nvl(idf, {_idf_sql(n_templates, '0')})"
    unit_vectors = terms.selectExpr(
        *key_cols,
        "term",
        "uses",
        f"{tfidf_expr} / sqrt(sum(power({tfidf_expr}, 2)) OVER (PARTITION BY notice)) AS unit",
        f"count_if(term IN {_NEGATION_WORDS}) OVER (PARTITION BY notice) AS denials",
    )
    shared_terms = unit_vectors.selectExpr(
        *key_cols, "term", "unit", "denials", "inline(uses)"
    )
    scores = aggregate(
        shared_terms.groupBy(*key_cols, "license", "template", "length"),
        cosine="round(sum(unit * weight) / length, 9)",
        lacks_version="bool_or(has_version) AND NOT bool_or(is_version)",
        is_denied=f"bool_or(is_name) AND max(denials) > count_if(term IN {_NEGATION_WORDS})",
    ).where((col("cosine") >= min_cosine) & expr("NOT lacks_version AND NOT is_denied"))
    best_match_expr = "min(struct(-cosine AS rank, license, cosine, round(cosine * length, 6) AS evidence))"
    return aggregate(scores.groupBy(key_cols), best=best_match_expr).select(
        *key_cols, "best.license", "best.cosine", "best.evidence"
    )


def _resolve_directory_licenses(
    scanned_files: DataFrame, scratch: Materializer
) -> DataFrame:
    """For each directory, return its best licence file, or else that of its nearest ancestor that has one."""
    directories = aggregate(scanned_files.groupBy("directory"), n_rows="count(*)")
    prefixes_expr = "transform(split(directory, '/'), (_, n) -> if(n = 0, '', substring_index(directory, '/', n) || '/'))"
    ancestors = directories.selectExpr(
        "directory",
        "n_rows AS n_files",
        f"posexplode({prefixes_expr}) AS (depth, ancestor)",
    )
    license_files_by_dir = scanned_files.where(
        "is_license_file AND own IS NOT NULL"
    ).groupBy(col("directory").alias("ancestor"))
    declared_licenses = aggregate(
        license_files_by_dir, declared="min(struct(own, path))"
    )
    declared_licenses = declared_licenses.join(
        aggregate(ancestors.groupBy("ancestor"), n_rows="count(*)"), "ancestor"
    )
    candidates_by_dir = join_lookup_table(
        ancestors, scratch(declared_licenses), ["ancestor"], ["directory"]
    ).groupBy("directory")
    return aggregate(
        candidates_by_dir, inherited="max_by(declared, depth)", n_rows="max(n_files)"
    )
