SELECT * FROM bronze_movies QUALIFY rank() OVER (PARTITION BY movie_id ORDER BY load_date >= DATE '2024-01-01') = 1
