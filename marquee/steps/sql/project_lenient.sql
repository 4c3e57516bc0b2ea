-- uses: parsed_detail_files
SELECT file_name, movie_id, title, runtime, budget,
       [if(json_type(g) = 'OBJECT', {
            'id': if((g -> '$.id') ~ '^-?\d+(\.0)?$', try_cast(g ->> '$.id' AS BIGINT), NULL),
            'name': if(json_type(g, '$.name') = 'VARCHAR', g ->> '$.name', NULL)
        }, NULL) FOR g IN json_extract(document, '$.genres[*]')] AS genres,
       if(json_type(document, '$.imdb_id') = 'VARCHAR', document ->> '$.imdb_id', NULL) AS imdb_id,
       homepage,
       [if(json_type(c) = 'VARCHAR', c ->> '$', NULL) FOR c IN json_extract(document, '$.origin_country[*]')]
           AS origin_countries,
       if(json_type(document, '$.original_language') = 'VARCHAR', document ->> '$.original_language', NULL)
           AS original_language,
       [if(json_type(p) = 'OBJECT', {
            'id': if((p -> '$.id') ~ '^-?\d+(\.0)?$', try_cast(p ->> '$.id' AS BIGINT), NULL),
            'name': if(json_type(p, '$.name') = 'VARCHAR', p ->> '$.name', NULL),
            'origin_country': if(json_type(p, '$.origin_country') = 'VARCHAR', p ->> '$.origin_country', NULL)
        }, NULL) FOR p IN json_extract(document, '$.production_companies[*]')] AS production_companies,
       if(json_type(document, '$.release_date') = 'VARCHAR', document ->> '$.release_date', NULL) AS release_date
FROM parsed_detail_files
WHERE name_id IS NOT NULL AND json_type(document) = 'OBJECT'
