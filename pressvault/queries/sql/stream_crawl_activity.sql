SELECT
    lower(split_part(url, '/', 3)) AS host,
    to_timestamp(floor(epoch(capture_ts) / 3600) * 3600) AS hour_start,
    count(*) AS capture_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(article_body) AS article_count
FROM (SELECT DISTINCT * FROM captures)
WHERE url IS NOT NULL AND capture_ts IS NOT NULL
GROUP BY ALL
