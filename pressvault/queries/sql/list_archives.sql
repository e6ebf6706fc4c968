SELECT file_name, batch_id, octet_length(file_bytes) AS byte_count
FROM archive_files
WHERE ends_with(file_name, '.warc.gz')
