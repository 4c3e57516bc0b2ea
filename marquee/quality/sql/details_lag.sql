-- uses: runs
SELECT date_trunc('week', first_date)::DATE AS debut_week, count(*) AS films, count(*) FILTER (wait <= 0) AS on_time,
       count(*) FILTER (wait > 0) AS late, count(*) FILTER (wait IS NULL) AS without_details,
       median(wait) FILTER (wait > 0) AS median_wait, (max(wait) FILTER (wait > 0))::INT AS longest_wait
FROM (
    SELECT first_date, min(load_date) - first_date AS wait
    FROM runs LEFT JOIN bronze_movies USING (movie_id)
    GROUP BY movie_id, first_date
)
GROUP BY debut_week
