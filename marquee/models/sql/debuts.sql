-- uses: history, runs
-- The first row of each film whose debut lies inside the history.
SELECT history.* FROM history JOIN runs USING (movie_id) WHERE run_date = first_date AND NOT from_start
