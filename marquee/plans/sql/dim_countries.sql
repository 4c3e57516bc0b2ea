SELECT DISTINCT movie_id, code AS origin_countries, country_common
FROM (
    SELECT movie_id, load_date, unnest(if(len(origin_countries) = 0, [NULL], origin_countries)) AS code
    FROM bronze_movies SEMI JOIN movie_ledger USING (movie_id)
) LEFT JOIN country_codes ON code = iso2
QUALIFY rank() OVER (PARTITION BY code ORDER BY load_date >= DATE '2024-01-01') = 1
