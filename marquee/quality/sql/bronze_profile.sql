-- uses: listings
WITH snapshots AS (SELECT * EXCLUDE (batch_seq, ingest_seq) FROM listings),
details AS (SELECT * EXCLUDE (load_seq, load_date) FROM bronze_movies),
missing AS (
    SELECT 'bronze_listings' AS table_name, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM snapshots) ON *)
    UNION ALL SELECT 'bronze_movies', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM details) ON *)
)
SELECT table_name, 'missing:' || name AS metric, value AS amount, NULL::DATE AS on_date,
       CASE WHEN name IN ('movie_id', 'vote_count', 'runtime', 'budget') THEN 'bigint'
            WHEN name IN ('vote_average', 'popularity') THEN 'double'
            WHEN name = 'run_date' THEN 'date'
            WHEN name = 'genres' THEN 'array<struct<id:bigint,name:string>>'
            WHEN name = 'origin_countries' THEN 'array<string>'
            WHEN name = 'production_companies' THEN 'array<struct<id:bigint,name:string,origin_country:string>>'
            ELSE 'string' END AS column_type
FROM missing
UNION ALL SELECT 'bronze_listings', 'rows', count(*), NULL, NULL FROM snapshots
UNION ALL SELECT 'bronze_listings', 'rows_with_missing',
    count(*) - (SELECT count(*) FROM snapshots WHERE COLUMNS(*) IS NOT NULL), NULL, NULL FROM snapshots
UNION ALL SELECT 'bronze_listings', 'duplicate_keys', count(*) - count(DISTINCT (movie_id, run_date)), NULL, NULL
    FROM snapshots
UNION ALL SELECT 'bronze_listings', 'duplicate_rows', count(*) - count(DISTINCT snapshots), NULL, NULL FROM snapshots
UNION ALL SELECT 'bronze_listings', 'first_date', NULL, min(run_date), NULL FROM snapshots
UNION ALL SELECT 'bronze_listings', 'last_date', NULL, max(run_date), NULL FROM snapshots
UNION ALL SELECT 'bronze_movies', 'rows', count(*), NULL, NULL FROM details
UNION ALL SELECT 'bronze_movies', 'rows_with_missing',
    count(*) - (SELECT count(*) FROM details WHERE COLUMNS(*) IS NOT NULL), NULL, NULL FROM details
UNION ALL SELECT 'bronze_movies', 'duplicate_keys', count(*) - count(DISTINCT [movie_id]), NULL, NULL FROM details
