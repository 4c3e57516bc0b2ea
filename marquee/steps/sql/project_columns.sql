SELECT movie_id, title, runtime, budget, imdb_id, homepage, original_language, release_date, origin_countries
FROM bronze_movies
