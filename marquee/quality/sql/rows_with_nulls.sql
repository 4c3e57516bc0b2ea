SELECT load_seq, movie_id, title, [name FOR name IN [
           if(movie_id IS NULL, 'movie_id', NULL), if(title IS NULL, 'title', NULL),
           if(runtime IS NULL, 'runtime', NULL), if(budget IS NULL, 'budget', NULL),
           if(imdb_id IS NULL, 'imdb_id', NULL), if(homepage IS NULL, 'homepage', NULL),
           if(original_language IS NULL, 'original_language', NULL), if(release_date IS NULL, 'release_date', NULL)
       ] IF name IS NOT NULL] AS missing_columns
FROM bronze_movies
WHERE len(missing_columns) > 0
