SELECT DISTINCT 'bronze' AS layer, movie_id FROM bronze_movies
