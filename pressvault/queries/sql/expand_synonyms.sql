WITH split AS (
    SELECT form_id, regexp_extract_all(word, '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{N}+(?:[.,;''’]\p{N}+)*|_)+') AS tokens
    FROM search_forms
),
terms AS (
    SELECT form_id, pos::INT AS pos, lower(token) AS term
    FROM (SELECT form_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM split)
    WHERE length(token) <= 255
),
alternatives AS (
    SELECT form_id, pos, term AS alternative, term FROM terms
    UNION
    SELECT form_id, pos, lower(other.word), term
    FROM terms
    JOIN synonym_groups own ON lower(own.word) = term
    JOIN synonym_groups other ON other.group_id = own.group_id
)
SELECT *, alternative = term AS is_original FROM alternatives
