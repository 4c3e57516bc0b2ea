-- uses: films, parsed_detail_files
WITH answers AS (
    SELECT movie_id, arg_max(body, response_id)::JSON AS answer
    FROM detail_responses
    WHERE http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
    GROUP BY movie_id
), chosen AS (
    SELECT movie_id, budget, coalesce(document, answer) AS source,
           CASE WHEN document IS NOT NULL THEN 'file' WHEN answer IS NOT NULL THEN 'response' ELSE 'none' END AS origin
    FROM films
    LEFT JOIN answers USING (movie_id)
    LEFT JOIN (SELECT file_name, document FROM parsed_detail_files WHERE json_type(document) = 'OBJECT')
        ON file_name = 'movie_' || movie_id || '.json'
)
SELECT movie_id, origin,
       if((source -> '$.revenue') ~ '^-?\d+(\.0)?$', try_cast(source ->> '$.revenue' AS BIGINT), NULL) AS revenue,
       if(json_type(source, '$.tagline') = 'VARCHAR', source ->> '$.tagline', NULL) AS tagline,
       if(revenue > 0 AND budget > 0, revenue / budget, NULL) AS return_ratio
FROM chosen
