-- uses: category_histogram, value_counts
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, label))::INT AS place
FROM (
    SELECT 'rating_category' AS column_name, rating_category AS label, row_count FROM category_histogram
    UNION ALL SELECT 'available_on_platform', available_on_platform::VARCHAR, row_count FROM value_counts
)
