SELECT load_seq, unnest(if(len(origin_countries) = 0, [NULL], origin_countries)) AS origin_countries FROM bronze_movies
