WITH checked AS (
    SELECT batch_id, source_file, record_index,
           concat_ws(',',
               CASE WHEN url IS NULL THEN 'url' END,
               CASE WHEN capture_ts IS NULL THEN 'capture_ts' END,
               CASE WHEN size_bytes IS NULL THEN 'size_bytes' END) AS missing
    FROM captures
)
SELECT batch_id, source_file, record_index, missing = '' AS is_valid, missing, count(*) AS copies
FROM checked
GROUP BY ALL
