-- uses: listings
WITH days AS (
    SELECT movie_id, run_date, max(popularity) AS popularity,
           run_date - lag(run_date) OVER (PARTITION BY movie_id ORDER BY run_date) AS gap
    FROM listings
    WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
    GROUP BY movie_id, run_date
)
SELECT movie_id, min(run_date) AS start_date, max(run_date) AS end_date, count(*) AS days_listed,
       max(popularity) AS peak_popularity
FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY movie_id ORDER BY run_date) AS run_no FROM days)
GROUP BY movie_id, run_no
