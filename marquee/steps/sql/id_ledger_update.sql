-- uses: union_distinct
SELECT * FROM union_distinct
