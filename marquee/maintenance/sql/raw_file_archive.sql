SELECT raw_path, strlen(content) AS byte_count, sha256(content) AS digest
FROM (
    SELECT 'listings/' || feed_id || '/' || file_name AS raw_path, content FROM listing_files
    UNION ALL SELECT 'details/' || file_name, content FROM detail_files
)
