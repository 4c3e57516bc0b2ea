-- uses: runs, films
WITH tied AS (
    SELECT movie_id, budget,
           [word FOR word IN ['netflix', 'tv.apple', 'primevideo', 'disneyplus', 'hbo', 'paramountplus', 'mubi',
                 'amazon']
            IF regexp_matches(homepage, '(?is)' || word)] AS words
    FROM films
)
SELECT platform, count(*) AS films, count(*) FILTER (len(words) <= 1) AS exclusive_films,
       count(days_listed) AS listed_films, avg(days_listed) AS mean_days, median(budget) FILTER (budget > 0)
           AS median_budget
FROM (SELECT *, unnest(if(len(words) = 0, ['none'], words)) AS platform FROM tied) LEFT JOIN runs USING (movie_id)
GROUP BY platform
