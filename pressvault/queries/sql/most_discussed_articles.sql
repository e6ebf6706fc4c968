WITH readings AS (
    SELECT * FROM captures
    WHERE url IS NOT NULL AND capture_ts IS NOT NULL AND article_body IS NOT NULL AND postings IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY url, batch_id ORDER BY capture_ts DESC, source_file DESC, record_index DESC)
),
gains AS (
    SELECT *, postings::BIGINT - lag(postings) OVER (PARTITION BY url ORDER BY batch_id) AS gain FROM readings
)
SELECT
    batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY gain DESC, url))::INT AS place,
    url, headline, postings, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 20
