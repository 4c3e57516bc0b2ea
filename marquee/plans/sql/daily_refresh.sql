-- uses: refreshed_snapshots, refreshed_documents
WITH details AS (
    SELECT movie_id,
           if((document -> '$.runtime') ~ '^-?\d+(\.0)?$', try_cast(document ->> '$.runtime' AS INT), 0) AS runtime,
           if(json_type(document, '$.original_language') = 'VARCHAR', document ->> '$.original_language', 'unknown')
               AS original_language,
           regexp_matches(if(json_type(document, '$.homepage') = 'VARCHAR', document ->> '$.homepage', ''),
                          '(?is)netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon')
               AS available_on_platform
    FROM refreshed_documents
), rated AS (
    SELECT *, quantile_cont(vote_average, [0.25, 0.5, 0.75]) OVER () AS cuts FROM refreshed_snapshots
)
SELECT movie_id, run_date::VARCHAR AS date, title, vote_average, vote_count, popularity,
       CASE WHEN vote_average <= cuts[1] THEN 'Mala' WHEN vote_average <= cuts[2] THEN 'Regular'
            WHEN vote_average <= cuts[3] THEN 'Buena' ELSE 'Excelente' END AS rating_category,
       runtime, original_language, available_on_platform
FROM rated LEFT JOIN details USING (movie_id)
