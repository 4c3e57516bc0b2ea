-- uses: observations
SELECT * EXCLUDE (batch_seq, ingest_seq) FROM observations
