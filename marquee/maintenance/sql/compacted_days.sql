-- What compaction leaves of each day. The number of files depends on the cluster and is not stated.
SELECT run_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, count(DISTINCT first_load) AS loads_after
FROM (
    SELECT movie_id, title, vote_average, vote_count, popularity, run_date, count(*) AS copies, min(batch_seq)
           AS first_load
    FROM bronze_listings
    GROUP BY ALL
)
GROUP BY run_date
