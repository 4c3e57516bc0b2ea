-- The first answer per page, up to the first page of its listing that was refused.
WITH answers AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document
    FROM listing_pages
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, page_no ORDER BY response_id) = 1
)
SELECT feed_id, run_date, page_no, json_extract(document, '$.results[*]') AS records,
       json_type(document) IS DISTINCT FROM 'OBJECT'
           OR coalesce(json_type(document, '$.results'), 'ARRAY') <> 'ARRAY' AS broken
FROM answers
QUALIFY bool_and(coalesce(http_status, 0) = 200) OVER (PARTITION BY feed_id, run_date ORDER BY page_no)
