SELECT *
FROM (
    SELECT movie_id, unnest(if(len(origin_countries) = 0, [NULL], origin_countries)) AS country_code, load_seq,
           if(load_date < DATE '2024-01-01', 1, 2) AS merge_no
    FROM bronze_movies
)
QUALIFY rank() OVER (PARTITION BY movie_id, country_code ORDER BY merge_no) = 1
