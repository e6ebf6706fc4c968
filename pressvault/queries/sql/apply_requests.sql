WITH newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
),
requests AS (
    SELECT
        *,
        count(*) FILTER (verb = 'delete') OVER (
            PARTITION BY url ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > 0 AS deleted_before,
        bool_or(verb = 'delete') OVER (PARTITION BY url) AS deleted
    FROM record_requests
),
judged AS (
    SELECT
        *,
        CASE
            WHEN verb NOT IN ('get', 'body', 'delete') THEN 'bad_verb'
            WHEN version_no IS NULL OR deleted_before THEN 'not_found'
            WHEN verb = 'body' AND body IS NULL THEN 'no_body'
            ELSE 'ok'
        END AS outcome
    FROM requests LEFT JOIN newest USING (url)
),
served AS (
    SELECT
        *,
        CASE WHEN outcome = 'ok' AND verb = 'body' THEN body END AS sent,
        CASE
            WHEN outcome != 'ok' OR verb != 'get' THEN []
            WHEN len(field_names) > 0 THEN field_names
            ELSE [
                'capture_ts', 'content_type', 'size_bytes', 'category', 'headline', 'author', 'date_published',
                'article_body', 'postings'
            ]
        END AS shown
    FROM judged
)
SELECT
    request_id, verb, url, outcome,
    CASE WHEN outcome IN ('ok', 'no_body') THEN s.version_no END AS version_no,
    CASE WHEN list_contains(shown, 'capture_ts') THEN capture_ts END AS capture_ts,
    CASE WHEN list_contains(shown, 'content_type') THEN content_type END AS content_type,
    CASE WHEN list_contains(shown, 'size_bytes') THEN size_bytes END AS size_bytes,
    CASE WHEN list_contains(shown, 'category') THEN category END AS category,
    CASE WHEN list_contains(shown, 'headline') THEN headline END AS headline,
    CASE WHEN list_contains(shown, 'author') THEN author END AS author,
    CASE WHEN list_contains(shown, 'date_published') THEN date_published END AS date_published,
    CASE WHEN list_contains(shown, 'article_body') THEN article_body END AS article_body,
    CASE WHEN list_contains(shown, 'postings') THEN postings END AS postings,
    octet_length(sent) AS byte_count,
    sha256(sent) AS body_sha256,
    s.version_no IS NOT NULL AND NOT deleted AS stored_after,
    s.version_no IS NOT NULL AND NOT deleted AS indexed_after
FROM served s
