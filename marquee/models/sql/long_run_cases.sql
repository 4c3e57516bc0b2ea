-- uses: debuts
SELECT CASE WHEN run_date < DATE '2024-01-01' THEN 'train' WHEN run_date >= DATE '2024-02-01' THEN 'score' END AS use,
       movie_id,
       EXISTS (
           SELECT * FROM history
           WHERE history.movie_id = debuts.movie_id AND history.run_date - debuts.run_date BETWEEN 21 AND 27
       ) AS long_run
FROM debuts
WHERE run_date + 27 <= (SELECT max(run_date) FROM history)
