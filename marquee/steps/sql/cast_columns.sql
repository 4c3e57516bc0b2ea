SELECT batch_seq, ingest_seq, vote_count::INT AS vote_count, run_date::VARCHAR AS run_date FROM bronze_listings
