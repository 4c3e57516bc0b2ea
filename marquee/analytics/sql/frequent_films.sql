SELECT date_trunc('month', run_date)::DATE AS month_start, movie_id,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows, count(*) AS rows_estimate
FROM bronze_listings
WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
GROUP BY month_start, movie_id
QUALIFY rows_estimate * 1000 >= month_rows
