SELECT file_name, try_cast(regexp_extract(split_part(split_part(file_name, '_', 2), '.', 1), '^\d+$') AS BIGINT)
       AS name_id
FROM detail_files
