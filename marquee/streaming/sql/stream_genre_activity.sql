-- uses: listings, films
SELECT run_date, genre_id, count(*) AS sightings, count(*) FILTER (vote_average > 0) AS rated,
       avg(vote_average) FILTER (vote_average > 0) AS mean_rating, sum(coalesce(popularity, 0)) AS total_popularity
FROM (
    SELECT run_date, vote_average, popularity, unnest(if(len(genre_ids) > 0, genre_ids, [NULL])) AS genre_id
    FROM listings LEFT JOIN films USING (movie_id)
    WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
)
GROUP BY ALL
