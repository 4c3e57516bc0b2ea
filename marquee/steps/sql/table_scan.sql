SELECT * FROM bronze_movies
