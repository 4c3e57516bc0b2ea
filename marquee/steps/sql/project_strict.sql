-- uses: bronze_snapshots
SELECT * EXCLUDE (run_date) FROM bronze_snapshots
