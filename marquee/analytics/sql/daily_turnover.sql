-- uses: showings, runs, loaded_days
SELECT *, showing - debuts - holdovers AS comebacks, lag(showing, 1, 0) OVER (ORDER BY run_date) - holdovers AS exits
FROM (
    SELECT today.run_date, count(*) AS showing, count(*) FILTER (today.run_date = first_date) AS debuts,
           count(yesterday.movie_id) AS holdovers
    FROM showings AS today
    JOIN runs USING (movie_id)
    JOIN loaded_days USING (run_date)
    LEFT JOIN showings AS yesterday ON yesterday.movie_id = today.movie_id AND yesterday.run_date = previous_day
    GROUP BY today.run_date
)
