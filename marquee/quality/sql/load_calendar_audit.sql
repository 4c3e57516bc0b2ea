-- uses: latest_before_load
WITH loads AS (
    SELECT run_date, batch_seq, count(*) AS row_count,
           list_sort(list(DISTINCT (ingest_seq, movie_id, title, vote_average, vote_count, popularity))) AS rows
    FROM bronze_listings
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM loads
)
SELECT run_date, coalesce(sum(row_count), 0)::BIGINT AS row_count, count(batch_seq) AS loads,
       count(*) FILTER (latest > run_date) AS late_loads, count(batch_seq) - count(DISTINCT rows) AS replayed_loads
FROM calendar LEFT JOIN loads USING (run_date) LEFT JOIN latest_before_load USING (batch_seq)
GROUP BY run_date
