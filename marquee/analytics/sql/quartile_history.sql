-- uses: history, loaded_days
WITH cuts AS (
    SELECT loaded_days.run_date, count(*) AS rows_so_far, quantile_cont(vote_average, [0.25, 0.5, 0.75]) AS q
    FROM loaded_days JOIN history ON history.run_date <= loaded_days.run_date
    GROUP BY ALL
)
SELECT run_date, rows_so_far, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       count(*) FILTER (len([c FOR c IN q IF c < vote_average]) <> len([c FOR c IN today IF c < vote_average]))
           AS relabelled
FROM (SELECT *, arg_max(q, run_date) OVER () AS today FROM cuts) JOIN history USING (run_date)
GROUP BY ALL
