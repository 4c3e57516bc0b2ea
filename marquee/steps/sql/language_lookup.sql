SELECT movie_id, original_language, language_name AS language
FROM bronze_movies LEFT JOIN language_codes ON iso_code = original_language
