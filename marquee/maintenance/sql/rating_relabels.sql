-- uses: observations, banded
WITH earlier AS (
    SELECT movie_id, run_date, quantile_cont(coalesce(vote_average, 0), [0.25, 0.5, 0.75]) OVER () AS cuts
    FROM observations
    WHERE coalesce(batch_seq < (SELECT min(batch_seq) FROM bronze_listings WHERE run_date >= DATE '2024-03-01'), true)
)
SELECT movie_id, run_date, vote_average,
       CASE WHEN vote_average <= cuts[1] THEN 'Mala' WHEN vote_average <= cuts[2] THEN 'Regular'
            WHEN vote_average <= cuts[3] THEN 'Buena' WHEN vote_average > cuts[3] THEN 'Excelente' END AS old_category,
       rating_category AS new_category
FROM banded LEFT JOIN earlier USING (movie_id, run_date)
WHERE old_category IS DISTINCT FROM rating_category
