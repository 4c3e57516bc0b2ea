-- uses: showings, loaded_days
WITH linked AS (
    SELECT *, lag(run_date) OVER (PARTITION BY movie_id ORDER BY run_date) AS shown_before
    FROM showings JOIN loaded_days USING (run_date)
), numbered AS (
    SELECT *, count(*) FILTER (shown_before IS NULL OR shown_before < previous_day)
                  OVER (PARTITION BY movie_id ORDER BY run_date) AS spell
    FROM linked
)
SELECT movie_id, spell::INT AS spell_no, min(run_date) AS start_date, max(run_date) AS end_date, count(*)
       AS days_listed,
       first(run_date - shown_before - 1 ORDER BY run_date)::INT AS gap_days
FROM numbered
GROUP BY movie_id, spell
