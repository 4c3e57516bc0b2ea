SELECT DISTINCT movie_id, original_language, language_name AS language
FROM bronze_movies SEMI JOIN movie_ledger USING (movie_id) LEFT JOIN language_codes ON original_language = iso_code
QUALIFY rank() OVER (PARTITION BY original_language ORDER BY load_date >= DATE '2024-01-01') = 1
