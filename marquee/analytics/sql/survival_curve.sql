-- uses: runs, films
WITH lengths AS (
    SELECT CASE WHEN budget >= 5000000 THEN 'high' WHEN budget > 0 THEN 'low' ELSE 'unknown' END AS budget_tier,
           span_days AS run_days, still_showing
    FROM runs LEFT JOIN films USING (movie_id)
    WHERE NOT from_start
), counts AS (
    SELECT budget_tier, run_days, (sum(count(*)) OVER (PARTITION BY budget_tier ORDER BY run_days DESC))::BIGINT
           AS at_risk,
           count(*) FILTER (NOT still_showing) AS ended, count(*) FILTER (still_showing) AS censored
    FROM lengths
    GROUP BY budget_tier, run_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY budget_tier ORDER BY run_days) AS survival FROM counts
