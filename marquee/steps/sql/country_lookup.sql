-- uses: explode_keep_empty
SELECT movie_id, codes.origin_countries, country_common
FROM explode_keep_empty AS codes
JOIN bronze_movies USING (load_seq)
LEFT JOIN (SELECT DISTINCT * FROM country_codes) ON iso2 = codes.origin_countries
