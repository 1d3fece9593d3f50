-- Year and category choices of the report filter.
SELECT 'year' AS filter, CAST(Year AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY Year) AS INTEGER) AS position
FROM (SELECT DISTINCT Year FROM sales_view WHERE Year IS NOT NULL)
UNION ALL SELECT 'category', 'All', 1
UNION ALL
SELECT 'category', Category, CAST(1 + row_number() OVER (ORDER BY Category COLLATE "binary") AS INTEGER)
FROM (SELECT DISTINCT Category FROM sales_view WHERE Category IS NOT NULL)
