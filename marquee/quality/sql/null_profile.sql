-- uses: listings
SELECT name AS column_name,
       CASE WHEN name = 'title' THEN 'string' WHEN name = 'run_date' THEN 'date'
            WHEN name IN ('vote_average', 'popularity') THEN 'double' ELSE 'bigint' END AS column_type,
       value AS missing
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM listings) ON *)
