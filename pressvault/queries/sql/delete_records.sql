SELECT
    url, count(*) AS version_count, max(version_no) AS newest_version,
    arg_max(coalesce(octet_length(body), 0), version_no) AS body_bytes, true AS in_index
FROM stored_versions
WHERE url NOT IN (SELECT url FROM record_requests WHERE verb = 'delete')
GROUP BY url
