-- uses: refreshed_snapshots, refreshed_documents
WITH countries AS (
    SELECT DISTINCT movie_id, code, country_common
    FROM (
        SELECT movie_id, run_date, unnest(if(len(codes) = 0, [NULL], codes)) AS code
        FROM (
            SELECT *, [if(json_type(c) = 'VARCHAR', c ->> '$', NULL)
                       FOR c IN json_extract(document, '$.origin_country[*]')] AS codes
            FROM refreshed_documents
        )
    ) LEFT JOIN country_codes ON code = iso2
    QUALIFY rank() OVER (PARTITION BY code ORDER BY run_date) = 1
), languages AS (
    SELECT DISTINCT movie_id,
           if(json_type(document, '$.original_language') = 'VARCHAR', document ->> '$.original_language', NULL) AS code
    FROM refreshed_documents
    QUALIFY rank() OVER (PARTITION BY code ORDER BY run_date) = 1
), genres AS (
    SELECT DISTINCT genre ->> '$.id' AS genre_id, genre ->> '$.name' AS genre_name
    FROM (SELECT run_date, unnest(json_extract(document, '$.genres[*]')) AS genre FROM refreshed_documents)
    WHERE (genre -> '$.id') ~ '^-?\d+(\.0)?$' AND json_type(genre, '$.name') = 'VARCHAR'
    QUALIFY rank() OVER (PARTITION BY genre_id ORDER BY run_date) = 1
)
SELECT 'silver_snapshots' AS table_name, count(*) AS row_count, count(DISTINCT movie_id) AS key_count
FROM refreshed_snapshots
UNION ALL SELECT 'silver_details', count(*), count(DISTINCT movie_id) FROM refreshed_documents
UNION ALL SELECT 'ledger', count(DISTINCT movie_id), count(DISTINCT movie_id) FROM refreshed_documents
UNION ALL SELECT 'dim_countries', count(*), count(DISTINCT code) FROM countries
UNION ALL SELECT 'dim_languages', count(*), count(DISTINCT code) FROM languages
UNION ALL SELECT 'dim_genres', count(*), count(DISTINCT genre_id) FROM genres
