SELECT rule, offender, count(*) AS row_count
FROM (
    SELECT 'listing_without_details' AS rule, movie_id::VARCHAR AS offender
    FROM bronze_listings ANTI JOIN bronze_movies USING (movie_id)
    UNION ALL SELECT 'details_never_listed', movie_id FROM bronze_movies ANTI JOIN bronze_listings USING (movie_id)
    UNION ALL SELECT 'details_not_in_ledger', movie_id FROM bronze_movies ANTI JOIN movie_ledger USING (movie_id)
    UNION ALL SELECT 'ledger_without_details', movie_id FROM movie_ledger ANTI JOIN bronze_movies USING (movie_id)
    UNION ALL SELECT 'unknown_country', code
    FROM (SELECT unnest(list_distinct(origin_countries)) AS code FROM bronze_movies) ANTI JOIN country_codes
        ON code = iso2
    UNION ALL SELECT 'unknown_language', original_language
    FROM bronze_movies ANTI JOIN language_codes ON original_language = iso_code
)
WHERE offender IS NOT NULL
GROUP BY ALL
