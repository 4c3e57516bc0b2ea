-- uses: listings
-- Per film and day, the row loaded first.
SELECT *
FROM listings
WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, run_date ORDER BY batch_seq, ingest_seq) = 1
