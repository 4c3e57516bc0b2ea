-- uses: history
SELECT movie_id, run_date, count(*) OVER week AS days_in_week, avg(popularity) OVER week AS week_mean,
       avg(popularity) OVER prior_week AS prior_mean, week_mean / prior_mean AS momentum
FROM history
WHERE popularity > 0
WINDOW week AS (PARTITION BY movie_id ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING),
       prior_week AS (
           PARTITION BY movie_id ORDER BY run_date
               RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
       )
