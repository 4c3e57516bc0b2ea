SELECT * FROM bronze_movies SEMI JOIN movie_ledger USING (movie_id)
