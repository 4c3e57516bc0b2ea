-- uses: parsed_listing_files
SELECT *, [name FOR name IN ['id', 'title', 'vote_average', 'vote_count', 'popularity']
           IF json_type(record) IS DISTINCT FROM 'OBJECT' OR NOT list_contains(json_keys(record), name)]
               AS missing_keys,
       if((record -> '$.id') ~ '^-?\d+(\.0)?$', try_cast(record ->> '$.id' AS BIGINT), NULL) AS movie_id
FROM (
    SELECT file_id, run_date, unnest(records) AS record, generate_subscripts(records, 1) AS ingest_seq
    FROM parsed_listing_files
    WHERE run_date IS NOT NULL
)
