-- uses: landed_records
-- The cleaned history after every logged day has run.
SELECT movie_id, run_date,
       if(json_type(record, '$.title') = 'VARCHAR', record ->> '$.title', 'Sin título') AS title,
       coalesce(try_cast((record -> '$.vote_average')::VARCHAR AS DOUBLE), 0) AS vote_average,
       if((record -> '$.vote_count') ~ '^-?\d+(\.0)?$', try_cast(record ->> '$.vote_count' AS INT), 0)
           AS vote_count,
       coalesce(try_cast((record -> '$.popularity')::VARCHAR AS DOUBLE), 0) AS popularity
FROM landed_records
ANTI JOIN (
    SELECT * FROM landed_records
    WHERE NOT coalesce(list_has_all(json_keys(record), ['id', 'title', 'vote_average', 'vote_count', 'popularity']),
          false)
) USING (feed_id, run_date)
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, run_date ORDER BY feed_id, ingest_seq) = 1
