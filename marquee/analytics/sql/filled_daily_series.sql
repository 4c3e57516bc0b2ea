-- uses: observations, runs
WITH days AS (
    SELECT movie_id, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS run_date FROM runs
), carried AS (
    SELECT movie_id, run_date, batch_seq IS NOT NULL AS listed,
           last_value(vote_average IGNORE NULLS) OVER forward AS vote_average,
           last_value(vote_count IGNORE NULLS) OVER forward AS vote_count, popularity,
           last_value(popularity IGNORE NULLS) OVER forward AS value_before,
           last_value(popularity IGNORE NULLS) OVER backward AS value_after,
           max(run_date) FILTER (popularity IS NOT NULL) OVER forward AS day_before,
           min(run_date) FILTER (popularity IS NOT NULL) OVER backward AS day_after
    FROM days LEFT JOIN observations USING (movie_id, run_date)
    WINDOW forward AS (PARTITION BY movie_id ORDER BY run_date),
           backward AS (PARTITION BY movie_id ORDER BY run_date DESC)
)
SELECT movie_id, run_date, listed, vote_average, vote_count,
       coalesce(popularity,
                value_before + (value_after - value_before) * (run_date - day_before) / (day_after - day_before))
           AS popularity
FROM carried
