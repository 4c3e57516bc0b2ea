-- uses: listing_records
WITH records AS (
    SELECT *, row_number() OVER () AS record_no, count(*) OVER (PARTITION BY endpoint) AS total
    FROM (
        SELECT 'listing' AS endpoint, run_date, record FROM listing_records
        UNION ALL SELECT 'details', run_date, if(json_valid(body), body, NULL)::JSON
        FROM (SELECT DISTINCT * FROM detail_responses WHERE http_status = 200)
    )
    WHERE json_type(record) = 'OBJECT'
), members AS (
    SELECT *
    FROM (
        SELECT endpoint, run_date, record_no, total, unnest(json_keys(record)) AS field,
               unnest(json_type(record, '$.*')) AS kind, generate_subscripts(json_keys(record), 1) AS place
        FROM records
    )
    QUALIFY place = max(place) OVER (PARTITION BY record_no, field)
)
SELECT endpoint, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(*) / max(total) AS record_share,
       min(run_date) AS first_date, max(run_date) AS last_date
FROM members
GROUP BY 1, 2, 3
