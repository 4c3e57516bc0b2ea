-- uses: history
SELECT movie_id, min(run_date) OVER film AS first_date, run_date AS last_date, title, vote_average, vote_count,
       popularity
FROM history
WINDOW film AS (PARTITION BY movie_id)
QUALIFY run_date = max(run_date) OVER film
