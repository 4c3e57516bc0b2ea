-- uses: history
SELECT movie_id, count(*) AS days_listed, max(popularity) AS peak_popularity,
       first(run_date ORDER BY popularity DESC, run_date) AS peak_date, max(vote_count) AS peak_votes,
       arg_max(vote_average, run_date) FILTER (vote_average > 0) AS last_rating,
       arg_max(vote_average, run_date) FILTER (vote_average > 0 AND vote_count > 0) AS voted_rating,
       arg_max(vote_count, run_date) FILTER (vote_average > 0 AND vote_count > 0) AS votes
FROM history
GROUP BY movie_id
