WITH pages AS (
    SELECT
        lower(split_part(url, '/', 3)) AS page_host,
        lower(trim(split_part(arg_max(coalesce(content_type, ''), version_no), ';', 1))) AS page_type,
        count(*) AS versions, sum(size_bytes) AS all_bytes, arg_max(size_bytes, version_no) AS newest_bytes
    FROM stored_versions
    GROUP BY url
)
SELECT
    CASE WHEN page_host IS NULL THEN 'all' WHEN page_type IS NULL THEN 'host' ELSE 'type' END AS grain,
    coalesce(page_host, '*') AS host, coalesce(page_type, '*') AS media_type,
    count(*) AS url_count, sum(versions)::BIGINT AS version_count,
    sum(all_bytes)::BIGINT AS total_bytes, sum(newest_bytes)::BIGINT AS current_bytes, max(versions) AS max_versions
FROM pages
GROUP BY ROLLUP (page_host, page_type)
