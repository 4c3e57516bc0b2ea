-- uses: track_records, films
WITH cases AS (
    SELECT movie_id, unnest(genre_ids) AS genre_id, [budget, days_listed, peak_popularity, last_rating]::DOUBLE[]
           AS figures
    FROM films JOIN track_records USING (movie_id)
    WHERE budget > 0 AND last_rating > 0
), ranks AS (
    SELECT *, rank() OVER (PARTITION BY genre_id, measure ORDER BY figure)
              + (count(*) OVER (PARTITION BY genre_id, measure, figure) - 1) / 2 AS mean_rank
    FROM (SELECT movie_id, genre_id, unnest(figures) AS figure, generate_subscripts(figures, 1) AS measure FROM cases)
)
SELECT genre_id, count(*) AS films,
       covar_pop(r[1], r[2]) / nullif(stddev_pop(r[1]) * stddev_pop(r[2]), 0) AS days_corr,
       covar_pop(r[1], r[3]) / nullif(stddev_pop(r[1]) * stddev_pop(r[3]), 0) AS popularity_corr,
       covar_pop(r[1], r[4]) / nullif(stddev_pop(r[1]) * stddev_pop(r[4]), 0) AS rating_corr
FROM (SELECT genre_id, list(mean_rank ORDER BY measure) AS r FROM ranks GROUP BY genre_id, movie_id)
GROUP BY genre_id
