-- uses: daily_places, films
WITH counts AS (
    SELECT date_trunc('month', run_date)::DATE AS month_start, coalesce(original_language, 'unknown') AS language_code,
           count(DISTINCT movie_id) AS films, count(*) AS listed, count(*) FILTER (place <= 20) AS on_top
    FROM daily_places LEFT JOIN films USING (movie_id)
    GROUP BY ALL
)
SELECT month_start, language_code, language_name, films, films / sum(films) OVER in_month AS film_share,
       listed / sum(listed) OVER in_month AS showing_share, on_top / sum(on_top) OVER in_month AS top_share,
       showing_share / film_share AS exposure_ratio
FROM counts LEFT JOIN language_codes ON iso_code = language_code
WINDOW in_month AS (PARTITION BY month_start)
