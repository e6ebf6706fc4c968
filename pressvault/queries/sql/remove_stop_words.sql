WITH split AS (
    SELECT doc_id, lang,
           regexp_extract_all(text, '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{N}+(?:[.,;''’]\p{N}+)*|_)+') AS tokens
    FROM documents
),
tokens AS (
    SELECT doc_id, lang, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM split
),
stop_words AS (
    SELECT DISTINCT list_name, lower(word) AS word FROM word_lists WHERE list_name IN ('stop_de', 'stop_en')
),
kept AS (
    SELECT doc_id,
           list(lower(token) ORDER BY pos) FILTER (WHERE word IS NULL) AS kept_terms,
           list(pos::INT ORDER BY pos) FILTER (WHERE word IS NULL) AS kept_positions,
           count(word) AS stopped
    FROM tokens LEFT JOIN stop_words ON list_name = 'stop_' || lang AND word = lower(token)
    WHERE length(token) <= 255
    GROUP BY doc_id
)
SELECT doc_id, coalesce(kept_terms, []) AS terms, coalesce(kept_positions, []) AS positions,
       coalesce(stopped, 0)::INT AS dropped
FROM documents LEFT JOIN kept USING (doc_id)
