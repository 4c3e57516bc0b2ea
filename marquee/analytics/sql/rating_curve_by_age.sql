-- uses: history, runs
SELECT (today.run_date - first_date)::INT AS age_days, count(*) AS films,
       avg(today.vote_average - debut.vote_average) FILTER (today.vote_average > 0 AND debut.vote_average > 0)
           AS mean_rating_drift,
       median(today.popularity / debut.popularity) FILTER (today.popularity > 0 AND debut.popularity > 0)
           AS median_popularity_ratio
FROM history AS today
JOIN runs USING (movie_id)
JOIN history AS debut ON debut.movie_id = today.movie_id AND debut.run_date = first_date
WHERE NOT from_start
GROUP BY age_days
