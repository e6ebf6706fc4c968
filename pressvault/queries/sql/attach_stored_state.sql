WITH newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
)
SELECT DISTINCT
    c.batch_id, c.source_file, c.record_index, c.url,
    s.version_no AS stored_version, s.capture_ts AS stored_ts, s.size_bytes AS stored_size,
    coalesce(c.capture_ts = s.capture_ts OR c.size_bytes = s.size_bytes, false) AS unchanged,
    CASE WHEN c.article_body IS NULL THEN 0 WHEN c.article_body = s.article_body THEN 2 ELSE 1 END AS article_status
FROM captures c LEFT JOIN newest s ON c.url = s.url
WHERE c.url IS NOT NULL AND c.capture_ts IS NOT NULL AND c.size_bytes IS NOT NULL
