SELECT movie_id, response_id, if(json_type(document, '$.title') = 'VARCHAR', document ->> '$.title', 'Sin título')
       AS title,
       if((document -> '$.runtime') ~ '^-?\d+(\.0)?$', try_cast(document ->> '$.runtime' AS BIGINT), 0) AS runtime,
       if((document -> '$.budget') ~ '^-?\d+(\.0)?$', try_cast(document ->> '$.budget' AS BIGINT), 0) AS budget,
       if(json_type(document, '$.homepage') = 'VARCHAR' AND (document ->> '$.homepage') <> '',
          document ->> '$.homepage', 'unknown') AS homepage,
       regexp_matches(homepage, '(?is)netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon')
           AS available_on_platform
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM detail_responses)
WHERE http_status = 200 AND json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY response_id) = 1
