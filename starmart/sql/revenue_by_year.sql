-- Revenue and line count per year.
SELECT Year, CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS Revenue, count(*) AS Orders
FROM sales_view GROUP BY Year ORDER BY Year
