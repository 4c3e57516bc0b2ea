-- uses: films
SELECT * EXCLUDE (genre_ids, company_ids, countries) FROM films
