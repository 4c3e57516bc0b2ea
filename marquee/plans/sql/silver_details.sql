-- uses: cleaned_movies
SELECT * EXCLUDE (load_seq, load_date)
FROM cleaned_movies
WHERE movie_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY movie_id ORDER BY load_date >= DATE '2024-01-01') = 1
