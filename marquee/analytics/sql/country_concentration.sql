-- uses: showings, films
WITH shares AS (
    SELECT week_start, country, count(*) AS own, own / sum(own) OVER (PARTITION BY week_start) AS share
    FROM (
        SELECT date_trunc('week', run_date)::DATE AS week_start, unnest(countries) AS country
        FROM showings JOIN films USING (movie_id)
    )
    GROUP BY week_start, country
)
SELECT week_start, sum(own)::BIGINT AS credits, count(*) AS countries, sum(share * share) AS concentration,
       exp(sum(-share * ln(share))) AS effective_countries, first(country ORDER BY own DESC, country) AS top_country,
       max(share) AS top_share
FROM shares
GROUP BY week_start
