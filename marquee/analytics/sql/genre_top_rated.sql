-- uses: track_records, films
SELECT genre_id, (row_number() OVER (PARTITION BY genre_id ORDER BY score DESC, movie_id))::INT AS place, movie_id,
       voted_rating AS vote_average, votes AS vote_count, score
FROM (
    SELECT *, (votes * voted_rating + 100 * avg(voted_rating) OVER ()) / (votes + 100) AS score
    FROM track_records
    WHERE votes > 0
)
JOIN (SELECT movie_id, unnest(genre_ids) AS genre_id FROM films) USING (movie_id)
QUALIFY place <= 20
