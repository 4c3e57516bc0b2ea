-- uses: runs, films
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY genre_id) AS size
    FROM (SELECT movie_id, unnest(genre_ids) AS genre_id FROM films)
)
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS films,
       count(*) * (SELECT count(DISTINCT movie_id) FROM members) / (a.size * b.size) AS lift,
       count(*) / (a.size + b.size - count(*)) AS overlap, avg(days_listed) AS mean_days
FROM members AS a JOIN members AS b USING (movie_id) LEFT JOIN runs USING (movie_id)
WHERE a.genre_id < b.genre_id
GROUP BY a.genre_id, b.genre_id, a.size, b.size
