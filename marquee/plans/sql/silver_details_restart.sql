SELECT movie_id, NOT bool_or(in_ledger) AS added, count(*) FILTER (NOT in_ledger) AS silver_rows
FROM (SELECT movie_id, true AS in_ledger FROM movie_ledger UNION ALL SELECT movie_id, false FROM bronze_movies)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
