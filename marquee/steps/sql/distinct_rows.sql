-- uses: country_lookup
SELECT DISTINCT * FROM country_lookup
