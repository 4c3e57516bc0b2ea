-- uses: landed_records
-- The film documents in silver after every logged day has run, with the day on which each went in.
WITH RECURSIVE successes AS (
    SELECT movie_id, run_date, response_id, if(json_valid(body), body, NULL)::JSON AS document
    FROM detail_responses
    WHERE http_status = 200
), fetched AS (
    SELECT listed.movie_id AS asked, listed.run_date, document
    FROM (SELECT DISTINCT movie_id, run_date FROM landed_records) AS listed
    JOIN successes ON listed.movie_id = successes.movie_id AND successes.run_date <= listed.run_date
    QUALIFY row_number() OVER (PARTITION BY asked ORDER BY listed.run_date, response_id) = 1
), offered AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS day_no, try_cast(document ->> '$.id' AS BIGINT) AS movie_id
    FROM fetched
    WHERE (document -> '$.id') ~ '^-?\d+(\.0)?$'
), stored (day_no, ids) AS (
    SELECT 1, []::BIGINT[]
    UNION ALL
    SELECT day_no + 1, list_concat(ids, (
        SELECT list(movie_id) FROM offered
        WHERE offered.day_no = stored.day_no AND NOT list_contains(ids, asked)
    ))
    FROM stored
    WHERE day_no < (SELECT max(day_no) FROM offered)
)
SELECT movie_id, run_date, document
FROM offered JOIN stored USING (day_no)
WHERE NOT list_contains(ids, asked) AND NOT list_contains(ids, movie_id)
