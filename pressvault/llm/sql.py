"""DuckDB SQL equivalents of the corpus queries, where expressible, over the `documents` and `embeddings` views."""

# The metrics computed by `quality_rules`, excluding its final pass/fail result.
QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS words
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Equivalent of `similar_text_groups`, using the exact Jaccard similarity of every document pair that shares a shingle.
SIMILAR_TEXT_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT p.doc_id, other_id FROM pairs p JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_common >= 90 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM texts
    UNION SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_IS_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

# The k-means assignment and centroid update steps.
# Both read `points(vec_id, part, place, value)` and `centres_<n>(centre, part, place, value)`.
_ASSIGNMENT_CTE = """
nearest_{n} AS MATERIALIZED (
    SELECT vec_id, part, centre, sum((p.value - c.value) * (p.value - c.value))::BIGINT AS distance
    FROM points p JOIN centres_{n} c USING (part, place) GROUP BY vec_id, part, centre
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, centre) = 1
)"""
_CENTROID_UPDATE_CTE = """
centres_{next} AS MATERIALIZED (
    SELECT centre, part, place, coalesce((total - (total % n + n) % n) // n, value)::BIGINT AS value
    FROM centres_{n} LEFT JOIN (
        SELECT centre, part, place, sum(value) AS total, count(*) AS n
        FROM points JOIN nearest_{n} USING (vec_id, part) GROUP BY ALL
    ) USING (centre, part, place)
)"""


def _build_iteration_ctes(num_iterations: int) -> str:
    iteration_ctes = [
        f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE}".format(n=n, next=n + 1)
        for n in range(num_iterations)
    ]
    return ",".join([*iteration_ctes, _ASSIGNMENT_CTE.format(n=num_iterations)])


CENTROID_CLUSTERS = f"""
WITH kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS turn
    FROM embeddings WHERE len(embedding) = 64 AND {_IS_FINITE_SQL}
), points AS (
    SELECT vec_id, turn, 0 AS part, generate_subscripts(embedding, 1) AS place,
        floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM kept
), centres_0 AS (SELECT turn AS centre, part, place, value FROM points WHERE turn < 16), {_build_iteration_ctes(3)}, digests AS (
    SELECT centre, sha256(string_agg(value::VARCHAR, ',' ORDER BY place)) AS centroid_sha256 FROM centres_3 GROUP BY ALL
)
SELECT vec_id, centre::INTEGER AS cluster, distance,
    (sum(distance) OVER (PARTITION BY centre))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest_3 JOIN digests USING (centre)
"""

VECTOR_CODES = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS turn FROM embeddings WHERE {_IS_FINITE_SQL}
), points AS (
    SELECT vec_id, turn, (generate_subscripts(embedding, 1) - 1) // (len(embedding) // 8) AS part,
        generate_subscripts(embedding, 1) AS place, floor(4096 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM kept
), centres_0 AS (SELECT turn AS centre, part, place, value FROM points WHERE turn < 16), {_build_iteration_ctes(6)}, codes AS (
    SELECT vec_id, string_agg(printf('%02x', centre), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest_6 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(value::VARCHAR, ',' ORDER BY part, centre, place)) FROM centres_6) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
"""
