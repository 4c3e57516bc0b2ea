-- uses: track_records, films
SELECT movie_id, coalesce(title, 'Sin título') AS title, language_name,
       coalesce(list_sort(list_distinct(country_names)), []) AS country_names,
       list_sort(list_distinct([genre.name FOR genre IN genres])) AS genre_names,
       coalesce(days_listed, 0) AS days_listed, last_rating, peak_popularity, peak_date
FROM films
LEFT JOIN track_records USING (movie_id)
LEFT JOIN language_codes ON iso_code = original_language
LEFT JOIN (
    SELECT movie_id, list(country_common) AS country_names
    FROM (SELECT movie_id, unnest(countries) AS iso2 FROM films) JOIN country_codes USING (iso2)
    GROUP BY movie_id
) USING (movie_id)
