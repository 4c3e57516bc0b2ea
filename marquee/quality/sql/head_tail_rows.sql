-- uses: head_rows, tail_rows
SELECT 'head' AS side, * FROM head_rows UNION ALL SELECT 'tail', * FROM tail_rows
