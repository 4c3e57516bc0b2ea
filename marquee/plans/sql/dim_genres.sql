SELECT DISTINCT genre.id AS genre_id, genre.name AS genre_name
FROM (SELECT load_date, unnest(genres) AS genre FROM bronze_movies SEMI JOIN movie_ledger USING (movie_id))
WHERE genre.id IS NOT NULL AND genre.name IS NOT NULL
QUALIFY rank() OVER (PARTITION BY genre.id ORDER BY load_date >= DATE '2024-01-01') = 1
