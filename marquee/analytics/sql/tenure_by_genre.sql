-- uses: runs, films
SELECT genre_id, min(list_min([genre.name FOR genre IN genres IF genre.id = genre_id])) AS genre_name, count(*)
       AS films,
       avg(days_listed) AS mean_days, quantile_cont(days_listed, 0.5) AS median_days,
       quantile_cont(days_listed, 0.9) AS p90_days
FROM (SELECT movie_id, genres, unnest(genre_ids) AS genre_id FROM films) JOIN runs USING (movie_id)
WHERE NOT from_start AND NOT still_showing
GROUP BY genre_id
