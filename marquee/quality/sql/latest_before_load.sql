-- Per batch_seq, the latest date among all rows with a lower one.
SELECT batch_seq, max(max(run_date)) OVER (ORDER BY batch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       AS latest
FROM bronze_listings
GROUP BY batch_seq
