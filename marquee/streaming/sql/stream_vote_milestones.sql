SELECT movie_id, milestone, run_date, vote_count, previous_high
FROM (
    SELECT *, unnest([100, 1000, 10000]) AS milestone,
           max(vote_count) OVER (
               PARTITION BY movie_id ORDER BY batch_seq, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_high
    FROM bronze_listings
    WHERE movie_id IS NOT NULL AND run_date IS NOT NULL AND vote_count IS NOT NULL
)
WHERE vote_count >= milestone AND (previous_high IS NULL OR previous_high < milestone)
