-- Per film, the details loaded first, with the distinct non-null ids and codes of its lists.
SELECT *,
       list_distinct([genre.id FOR genre IN genres]) AS genre_ids,
       list_distinct([company.id FOR company IN production_companies]) AS company_ids,
       list_distinct(origin_countries) AS countries
FROM bronze_movies
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY load_seq) = 1
