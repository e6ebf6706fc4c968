WITH newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
)
SELECT
    lower(split_part(url, '/', 3)) AS host,
    split_part(coalesce(category, ''), ' > ', 1) AS section,
    coalesce(strftime(make_timestamp(epoch_us(date_published)), '%Y-%m'), '') AS pub_month,
    count(*) AS article_count,
    count(DISTINCT nullif(author, '')) AS author_count,
    coalesce(sum(postings), 0)::BIGINT AS total_postings,
    median(postings::DOUBLE) AS median_postings
FROM newest
WHERE article_body IS NOT NULL
GROUP BY ALL
