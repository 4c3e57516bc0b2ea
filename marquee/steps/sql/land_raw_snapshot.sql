-- uses: taken_pages
SELECT feed_id, strftime(run_date, 'now_playing_%Y%m%d.json') AS file_name, coalesce(sum(len(records)), 0)::INT
       AS records
FROM (SELECT DISTINCT feed_id, run_date FROM listing_pages) LEFT JOIN taken_pages USING (feed_id, run_date)
GROUP BY feed_id, run_date
HAVING count(*) FILTER (broken) = 0
