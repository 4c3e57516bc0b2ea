-- uses: history
SELECT measure, row_count, cuts[1] AS q1, cuts[2] AS q2, cuts[3] AS q3
FROM (
    SELECT 'vote_average' AS measure, count(*) AS row_count, quantile_cont(vote_average, [0.25, 0.5, 0.75]) AS cuts
    FROM history
    UNION ALL SELECT 'vote_count', count(*), quantile_cont(vote_count, [0.25, 0.5, 0.75]) FROM history
    UNION ALL SELECT 'popularity', count(*), quantile_cont(popularity, [0.25, 0.5, 0.75]) FROM history
)
