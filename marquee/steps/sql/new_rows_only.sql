SELECT * FROM bronze_movies ANTI JOIN movie_ledger USING (movie_id) WHERE movie_id IS NOT NULL
