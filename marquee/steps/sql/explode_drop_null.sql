SELECT * FROM (SELECT load_seq, unnest(genres) AS genre FROM bronze_movies) WHERE genre IS NOT NULL
