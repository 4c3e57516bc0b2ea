-- Listing files with the date in their name and their content, if it is JSON.
SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS records
FROM (
    SELECT file_id, feed_id, file_name, if(json_valid(content), content, NULL)::JSON AS document,
           try_strptime(regexp_extract(file_name, '^now_playing_(\d{8})\.json$', 1), '%Y%m%d')::DATE AS run_date
    FROM listing_files
)
