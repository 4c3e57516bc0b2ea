SELECT movie_id FROM movie_ledger UNION SELECT movie_id FROM bronze_movies WHERE movie_id IS NOT NULL
