-- uses: daily_places, loaded_days
SELECT today.run_date, today.place::INT AS place, today.movie_id, today.title, today.popularity,
       yesterday.place AS previous_place, count(*) OVER (PARTITION BY today.movie_id ORDER BY today.run_date)
           AS days_in_chart
FROM daily_places AS today
JOIN loaded_days USING (run_date)
LEFT JOIN daily_places AS yesterday ON yesterday.movie_id = today.movie_id AND yesterday.run_date = previous_day
WHERE today.place <= 10
