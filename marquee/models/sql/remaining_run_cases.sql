-- uses: showings
SELECT 'score' AS use, movie_id, count(*) FILTER (run_date <= DATE '2024-02-01') AS days_so_far,
       count(*) FILTER (run_date - DATE '2024-02-01' BETWEEN 1 AND 28) AS actual_days
FROM showings
GROUP BY movie_id
HAVING bool_or(run_date = DATE '2024-02-01')
