-- uses: listings
SELECT (row_number() OVER (ORDER BY batch_seq, ingest_seq))::INT AS place, *
FROM (SELECT * FROM listings ORDER BY batch_seq DESC, ingest_seq DESC LIMIT 5)
