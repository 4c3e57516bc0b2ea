SELECT movie_id, run_date, count(*) AS counts
FROM bronze_listings
WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
GROUP BY ALL
HAVING counts > 1
