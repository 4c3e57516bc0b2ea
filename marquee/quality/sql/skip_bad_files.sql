-- uses: parsed_detail_files
SELECT file_name, name_id,
       CASE WHEN name_id IS NULL THEN 'bad_name' WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object' END AS reason
FROM parsed_detail_files
WHERE reason IS NOT NULL
