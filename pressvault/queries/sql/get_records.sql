WITH newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
),
requests AS (
    SELECT *, coalesce(len(field_names), 0) = 0 AS wants_all FROM record_requests WHERE verb = 'get'
)
SELECT
    request_id, version_no IS NOT NULL AS found, r.url, version_no,
    CASE WHEN wants_all OR list_contains(field_names, 'capture_ts') THEN s.capture_ts END AS capture_ts,
    CASE WHEN wants_all OR list_contains(field_names, 'content_type') THEN s.content_type END AS content_type,
    CASE WHEN wants_all OR list_contains(field_names, 'size_bytes') THEN s.size_bytes END AS size_bytes,
    CASE WHEN wants_all OR list_contains(field_names, 'category') THEN s.category END AS category,
    CASE WHEN wants_all OR list_contains(field_names, 'headline') THEN s.headline END AS headline,
    CASE WHEN wants_all OR list_contains(field_names, 'author') THEN s.author END AS author,
    CASE WHEN wants_all OR list_contains(field_names, 'date_published') THEN s.date_published END AS date_published,
    CASE WHEN wants_all OR list_contains(field_names, 'article_body') THEN s.article_body END AS article_body,
    CASE WHEN wants_all OR list_contains(field_names, 'postings') THEN s.postings END AS postings
FROM requests r LEFT JOIN newest s ON r.url = s.url
