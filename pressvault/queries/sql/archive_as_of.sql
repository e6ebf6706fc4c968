WITH versions AS (
    SELECT *, capture_ts <= TIMESTAMPTZ '2014-02-04 00:00:00+00' AS is_past FROM stored_versions
)
SELECT
    url, version_no, capture_ts, size_bytes, headline,
    min(capture_ts) FILTER (WHERE NOT is_past) OVER (PARTITION BY url) AS replaced_at,
    version_no = max(version_no) OVER (PARTITION BY url) AS is_current
FROM versions
QUALIFY is_past AND row_number() OVER (PARTITION BY url ORDER BY is_past DESC, capture_ts DESC, version_no DESC) = 1
