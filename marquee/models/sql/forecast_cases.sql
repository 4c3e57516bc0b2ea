-- uses: history
SELECT 'score' AS use, today.movie_id, today.run_date, later.popularity AS actual_popularity
FROM history AS today
LEFT JOIN history AS later
    ON later.movie_id = today.movie_id AND later.run_date = today.run_date + 7 AND later.popularity > 0
WHERE today.popularity > 0 AND today.run_date >= DATE '2024-03-01'
