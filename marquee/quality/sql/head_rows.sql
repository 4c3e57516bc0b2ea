-- uses: listings
SELECT (row_number() OVER (ORDER BY batch_seq, ingest_seq))::INT AS place, * FROM listings QUALIFY place <= 5
