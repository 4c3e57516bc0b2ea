-- uses: history
SELECT movie_id, run_date, vote_average, vote_count, lag(run_date) OVER film AS previous_date,
       vote_average - lag(vote_average) OVER film AS rating_change, vote_count - lag(vote_count) OVER film
           AS vote_change,
       vote_change / (run_date - previous_date) AS votes_per_day
FROM history
WHERE vote_average > 0 AND vote_count > 0
WINDOW film AS (PARTITION BY movie_id ORDER BY run_date)
