-- The *.json files with the id in their name and their content, if it is JSON.
SELECT *, if((document -> '$.id') ~ '^-?\d+(\.0)?$', try_cast(document ->> '$.id' AS BIGINT), NULL) AS movie_id,
       if(json_type(document, '$.title') = 'VARCHAR', document ->> '$.title', NULL) AS title,
       if((document -> '$.runtime') ~ '^-?\d+(\.0)?$', try_cast(document ->> '$.runtime' AS BIGINT), NULL)
           AS runtime,
       if((document -> '$.budget') ~ '^-?\d+(\.0)?$', try_cast(document ->> '$.budget' AS BIGINT), NULL) AS budget,
       if(json_type(document, '$.homepage') = 'VARCHAR', document ->> '$.homepage', NULL) AS homepage
FROM (
    SELECT file_name, landed_at, if(json_valid(content), content, NULL)::JSON AS document,
           try_cast(regexp_extract(file_name, '^[^_]*_(\d+)[_.]', 1) AS BIGINT) AS name_id
    FROM detail_files
    WHERE ends_with(file_name, '.json')
)
