-- uses: observations
SELECT movie_id, run_date, coalesce(title, 'Sin título') AS title, coalesce(vote_average, 0) AS vote_average,
       coalesce(vote_count, 0) AS vote_count, coalesce(popularity, 0) AS popularity
FROM observations
