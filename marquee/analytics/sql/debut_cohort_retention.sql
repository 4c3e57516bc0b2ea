-- uses: showings, runs
WITH members AS (SELECT movie_id, date_trunc('week', first_date)::DATE AS cohort_week FROM runs WHERE NOT from_start),
weeks AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(run_date) FROM showings) - cohort_week) // 7))::INT AS week_no
    FROM members
)
SELECT cohort_week, week_no, count(*) AS cohort_films, count(listed.movie_id) AS retained,
       retained / cohort_films AS retention
FROM weeks
LEFT JOIN (SELECT DISTINCT movie_id, date_trunc('week', run_date)::DATE AS week FROM showings) AS listed
    ON listed.movie_id = weeks.movie_id AND week = cohort_week + 7 * week_no
GROUP BY cohort_week, week_no
