-- The latest three years with sales.
SELECT DISTINCT Year FROM sales_view WHERE Year IS NOT NULL ORDER BY Year DESC LIMIT 3
