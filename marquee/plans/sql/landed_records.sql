-- uses: taken_pages
SELECT feed_id, run_date, record,
       (row_number() OVER (PARTITION BY feed_id, run_date ORDER BY page_no, place))::INT AS ingest_seq,
       if((record -> '$.id') ~ '^-?\d+(\.0)?$', try_cast(record ->> '$.id' AS BIGINT), NULL) AS movie_id
FROM (
    SELECT feed_id, run_date, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM taken_pages ANTI JOIN (SELECT * FROM taken_pages WHERE broken) USING (feed_id, run_date)
)
