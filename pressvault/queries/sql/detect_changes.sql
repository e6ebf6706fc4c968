WITH RECURSIVE newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
),
arrivals AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY batch_id, source_file, record_index) AS step
    FROM (SELECT DISTINCT * FROM captures)
    WHERE url IS NOT NULL AND capture_ts IS NOT NULL AND size_bytes IS NOT NULL
),
heads AS (
    SELECT a.url, 0::BIGINT AS step, NULL::VARCHAR AS reason, false AS accepted,
           s.capture_ts AS head_ts, s.size_bytes AS head_size, s.article_body AS head_article
    FROM arrivals a LEFT JOIN newest s ON a.url = s.url
    WHERE a.step = 1
    UNION ALL
    SELECT url, step, reason, reason IN ('first', 'article_new', 'size_changed') AS accepted,
           if(accepted, capture_ts, head_ts),
           if(accepted, size_bytes, head_size),
           coalesce(article_body, head_article)
    FROM (
        SELECT a.*, head_ts, head_size, head_article,
               CASE
                   WHEN head_ts IS NULL THEN 'first'
                   WHEN article_body = head_article THEN 'article_same'
                   WHEN article_body IS NOT NULL THEN 'article_new'
                   WHEN capture_ts = head_ts THEN 'same_date'
                   WHEN size_bytes = head_size THEN 'same_size'
                   ELSE 'size_changed'
               END AS reason
        FROM heads h JOIN arrivals a ON a.url = h.url AND a.step = h.step + 1
    )
)
SELECT batch_id, source_file, record_index, url, reason, accepted
FROM arrivals JOIN heads USING (url, step)
