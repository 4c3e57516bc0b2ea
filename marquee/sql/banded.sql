-- uses: history
SELECT * EXCLUDE (cuts),
       CASE WHEN vote_average <= cuts[1] THEN 'Mala' WHEN vote_average <= cuts[2] THEN 'Regular'
            WHEN vote_average <= cuts[3] THEN 'Buena' ELSE 'Excelente' END AS rating_category
FROM (SELECT *, (SELECT quantile_cont(vote_average, [0.25, 0.5, 0.75]) FROM history) AS cuts FROM history)
