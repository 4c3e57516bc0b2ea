-- uses: fetch_worklist
WITH answers AS (
    SELECT *, min(response_id) FILTER (http_status = 200) OVER (PARTITION BY movie_id) AS success_id
    FROM (SELECT DISTINCT * FROM detail_responses)
)
SELECT movie_id, first_listed, if(max(success_id) IS NULL, 'pending', 'landed') AS outcome,
       count(response_id) FILTER (success_id IS NULL OR response_id < success_id) AS failed_tries,
       max(body) FILTER (response_id = success_id) AS body
FROM fetch_worklist LEFT JOIN answers USING (movie_id)
GROUP BY movie_id, first_listed
