-- uses: banded
SELECT rating_category, count(*) AS row_count FROM banded GROUP BY ALL
