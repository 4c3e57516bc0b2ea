SELECT count(*) - count(DISTINCT [movie_id]) AS duplicates FROM bronze_movies
