-- uses: track_records, films
WITH namings AS (
    SELECT company.id AS id, company.name AS name, count(DISTINCT movie_id) AS uses
    FROM (SELECT movie_id, unnest(production_companies) AS company FROM films)
    WHERE company.name IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, (SELECT first(name ORDER BY uses DESC, name) FROM namings WHERE id = company_id) AS company_name,
       count(*) AS films, coalesce(sum(budget / len(company_ids)) FILTER (budget > 0), 0) AS shared_budget,
       coalesce(sum(days_listed), 0)::BIGINT AS days_listed, sum(voted_rating * votes) / sum(votes) AS rating,
       first(movie_id ORDER BY days_listed DESC, movie_id) FILTER (days_listed > 0) AS top_movie_id
FROM (SELECT *, unnest(company_ids) AS company_id FROM films) LEFT JOIN track_records USING (movie_id)
GROUP BY company_id
