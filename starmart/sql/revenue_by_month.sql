-- Revenue per month in calendar order.
SELECT Year, Month, min(MonthName) AS MonthName, CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS TotalRevenue
FROM sales_view GROUP BY Year, Month ORDER BY Year, Month
