WITH requested AS (
    SELECT *, regexp_extract(lower(trim(split_part(content_type, ';', 1))), '[/+]([a-z0-9]{1,12})$', 1) AS subtype
    FROM stored_versions
    WHERE url IN (SELECT url FROM record_requests WHERE verb = 'body')
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
)
SELECT
    url, version_no, content_type, octet_length(body) AS byte_count, sha256(body) AS body_sha256,
    left(sha256(url), 3) || '/' || concat_ws('.', sha256(url), nullif(subtype, '')) AS file_name
FROM requested
WHERE body IS NOT NULL
