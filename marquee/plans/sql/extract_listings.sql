-- uses: taken_pages, landed_records
WITH listings AS (
    SELECT DISTINCT feed_id, run_date, strftime(run_date, 'now_playing_%Y%m%d.json') AS file_name FROM listing_pages
), outcomes AS (
    SELECT *, CASE WHEN (feed_id, file_name) IN (SELECT (feed_id, file_name) FROM listing_files) THEN 'exists'
                   WHEN broken THEN 'failed' ELSE 'landed' END AS outcome
    FROM listings
    LEFT JOIN (SELECT feed_id, run_date, count(*) AS taken, bool_or(broken) AS broken FROM taken_pages GROUP BY ALL)
        USING (feed_id, run_date)
    LEFT JOIN (SELECT feed_id, run_date, list(movie_id ORDER BY ingest_seq) AS ids FROM landed_records GROUP BY ALL)
        USING (feed_id, run_date)
)
SELECT feed_id, run_date, file_name, outcome,
       if(outcome = 'landed', coalesce(taken, 0), NULL)::INT AS page_count,
       if(outcome = 'landed', coalesce(ids, []), NULL) AS movie_ids
FROM outcomes
