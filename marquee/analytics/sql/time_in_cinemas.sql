-- uses: runs, loaded_days
SELECT movie_id, first_date, last_date, days_listed, span_days,
       (SELECT count(*) FROM loaded_days WHERE run_date BETWEEN first_date AND last_date) - days_listed AS days_absent,
       from_start, still_showing
FROM runs
