-- uses: listing_file_rejects, bronze_snapshots
SELECT run_date, accepted_files, rejected_files, count(batch_seq) AS row_count, count(DISTINCT movie_id) AS films
FROM (
    SELECT run_date, count(*) - count(reason) AS accepted_files, count(reason) AS rejected_files
    FROM parsed_listing_files LEFT JOIN listing_file_rejects USING (file_id)
    WHERE run_date IS NOT NULL
    GROUP BY run_date
) LEFT JOIN bronze_snapshots USING (run_date)
GROUP BY ALL
