-- uses: bronze_snapshots
SELECT batch_seq, ingest_seq, movie_id, run_date::VARCHAR AS date FROM bronze_snapshots
