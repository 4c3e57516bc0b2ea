-- uses: parsed_listing_files, listing_records
SELECT file_id, feed_id, file_name,
       CASE WHEN run_date IS NULL THEN 'bad_name' WHEN document IS NULL THEN 'bad_json'
            WHEN records IS NULL THEN 'not_array' WHEN bad_records > 0 THEN 'bad_record' END AS reason,
       bad_records, first_bad, missing_keys
FROM parsed_listing_files
LEFT JOIN (
    SELECT file_id, count(*)::INT AS bad_records, min(ingest_seq)::INT AS first_bad,
           arg_min(missing_keys, ingest_seq) AS missing_keys
    FROM listing_records
    WHERE len(missing_keys) > 0
    GROUP BY file_id
) USING (file_id)
WHERE reason IS NOT NULL
