WITH answers AS (
    SELECT *, coalesce(http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT', false) AS good
    FROM (
        SELECT 'listing' AS endpoint, response_id, run_date, [feed_id, page_no] AS target, http_status, body
        FROM listing_pages
        UNION SELECT 'details', response_id, run_date, [movie_id], http_status, body FROM detail_responses
    )
)
SELECT endpoint, run_date, count(*) AS responses, count(*) FILTER (good) AS usable,
       count(*) FILTER (http_status = 200 AND NOT good) AS broken, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status NOT IN (200, 429))
           AS other_errors,
       count(DISTINCT target) AS targets, targets - count(DISTINCT target) FILTER (good) AS unresolved
FROM answers
GROUP BY endpoint, run_date
