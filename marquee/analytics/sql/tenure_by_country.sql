-- uses: runs, films
SELECT country_code, (SELECT min(country_common) FROM country_codes WHERE iso2 = country_code) AS country_name,
       count(*) AS films, count(*) FILTER (weight < 1) AS coproductions, sum(weight) AS film_weight,
       sum(weight * days_listed) / sum(weight) AS mean_days
FROM (SELECT movie_id, 1 / len(countries) AS weight, unnest(countries) AS country_code FROM films)
JOIN runs USING (movie_id)
WHERE NOT from_start AND NOT still_showing
GROUP BY country_code
