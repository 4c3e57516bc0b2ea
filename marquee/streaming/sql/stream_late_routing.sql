-- uses: latest_before_load
SELECT run_date,
       CASE WHEN delay IS NULL THEN 'invalid' WHEN delay = 0 THEN 'on_time'
           WHEN delay <= 7 THEN 'late' ELSE 'backfill' END
           AS route,
       count(*) AS row_count, max(delay)::INT AS max_delay
FROM (
    SELECT run_date, if(movie_id IS NULL OR run_date IS NULL, NULL, greatest(coalesce(latest - run_date, 0), 0))
           AS delay
    FROM bronze_listings JOIN latest_before_load USING (batch_seq)
)
GROUP BY ALL
