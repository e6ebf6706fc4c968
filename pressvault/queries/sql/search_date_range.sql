WITH newest AS (
    SELECT * FROM stored_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY url)
),
ranges AS (
    SELECT form_id, nullif(date_from, '') AS first_day, nullif(date_to, '') AS last_day FROM search_forms
)
SELECT form_id, url, date_published
FROM ranges JOIN newest
    ON epoch_us(date_published)
        BETWEEN epoch_us(try_cast(coalesce(first_day, '0001-01-01') || ' 00:00:00' AS TIMESTAMP))
        AND epoch_us(try_cast(coalesce(last_day, '9999-12-31') || ' 23:59:59' AS TIMESTAMP))
WHERE regexp_full_match(concat(first_day, last_day), '(\d{4}-\d\d-\d\d){1,2}')
