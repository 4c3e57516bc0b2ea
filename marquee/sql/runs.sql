-- uses: showings
SELECT movie_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS days_listed,
       (max(run_date) - min(run_date) + 1)::INT AS span_days,
       min(run_date) = (SELECT min(run_date) FROM showings) AS from_start,
       max(run_date) = (SELECT max(run_date) FROM showings) AS still_showing
FROM showings
GROUP BY movie_id
