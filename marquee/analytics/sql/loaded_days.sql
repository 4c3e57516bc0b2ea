-- uses: showings
SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_day FROM (SELECT DISTINCT run_date FROM showings)
