SELECT movie_id, title, runtime::INT AS runtime, budget, imdb_id, homepage, original_language FROM bronze_movies
