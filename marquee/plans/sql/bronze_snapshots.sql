-- uses: listing_records
SELECT movie_id,
       if(json_type(record, '$.title') = 'VARCHAR', record ->> '$.title', NULL) AS title,
       try_cast((record -> '$.vote_average')::VARCHAR AS DOUBLE) AS vote_average,
       if((record -> '$.vote_count') ~ '^-?\d+(\.0)?$', try_cast(record ->> '$.vote_count' AS BIGINT), NULL)
           AS vote_count,
       try_cast((record -> '$.popularity')::VARCHAR AS DOUBLE) AS popularity,
       run_date, file_id AS batch_seq, ingest_seq
FROM listing_records
WHERE file_id NOT IN (SELECT file_id FROM listing_records WHERE len(missing_keys) > 0)
