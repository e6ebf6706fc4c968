WITH newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
)
SELECT
    url, size_bytes, postings,
    row_number() OVER (ORDER BY size_bytes, url) - 1 AS by_size_asc,
    row_number() OVER (ORDER BY size_bytes DESC, url) - 1 AS by_size_desc,
    row_number() OVER (ORDER BY coalesce(postings, 0) DESC, url) - 1 AS by_postings
FROM newest
