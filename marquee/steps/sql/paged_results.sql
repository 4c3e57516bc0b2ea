-- uses: landed_records
SELECT feed_id, run_date, ingest_seq AS place, movie_id,
       if(json_type(record, '$.title') = 'VARCHAR', record ->> '$.title', NULL) AS title
FROM landed_records
