-- Every bronze film row by the rules of silver, with its load.
SELECT load_seq, load_date, movie_id, coalesce(title, 'Sin título') AS title, coalesce(runtime, 0)::INT AS runtime,
       coalesce(budget, 0) AS budget, coalesce(imdb_id, 'unknown') AS imdb_id,
       coalesce(nullif(homepage, ''), 'unknown') AS homepage,
       coalesce(original_language, 'unknown') AS original_language,
       try_cast(regexp_extract(coalesce(release_date, '1900-01-01'), '^\d{4}-\d{2}-\d{2}$') AS TIMESTAMP)
           AS release_date,
       [genre.id FOR genre IN genres IF genre IS NOT NULL] AS genre_ids,
       '[' || coalesce(array_to_string([coalesce('''' || c || '''', 'None') FOR c IN origin_countries], ' '), '') || ']'
           AS origin_countries,
       regexp_matches(coalesce(homepage, ''),
             '(?is)netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon')
           AS available_on_platform
FROM bronze_movies
