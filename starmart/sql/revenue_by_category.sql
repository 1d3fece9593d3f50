-- Revenue and lines per category, largest first.
SELECT Category, CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS Revenue, count(*) AS Orders
FROM sales_view WHERE Category IS NOT NULL GROUP BY Category ORDER BY Revenue DESC, Category
