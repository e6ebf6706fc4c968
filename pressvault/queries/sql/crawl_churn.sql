WITH crawls AS (
    SELECT batch_id, lead(batch_id) OVER (ORDER BY batch_id) AS following
    FROM (SELECT DISTINCT batch_id FROM captures)
),
visits AS (
    SELECT DISTINCT
        url, batch_id,
        batch_id > min(batch_id) OVER (PARTITION BY url) OR url IN (SELECT url FROM stored_versions) AS is_known
    FROM captures
    WHERE url IS NOT NULL
),
expected AS (
    SELECT url, following AS batch_id, true AS was_there
    FROM visits JOIN crawls USING (batch_id)
    WHERE following IS NOT NULL
)
SELECT
    batch_id, lower(split_part(url, '/', 3)) AS host,
    count(*) FILTER (WHERE was_there AND is_known) AS kept_urls,
    count(*) FILTER (WHERE is_known IS NULL) AS gone_urls,
    count(*) FILTER (WHERE was_there IS NULL AND is_known) AS returned_urls,
    count(*) FILTER (WHERE NOT is_known) AS new_urls
FROM visits FULL JOIN expected USING (url, batch_id)
GROUP BY 1, 2
