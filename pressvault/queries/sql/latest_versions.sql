SELECT
    url, version_no, capture_ts, content_type, size_bytes, category, headline, author, date_published, article_body,
    postings, octet_length(body) AS byte_count, sha256(body) AS body_sha256
FROM stored_versions
QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
