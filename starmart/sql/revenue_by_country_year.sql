-- Revenue, lines and distinct customers per country and year.
SELECT c.CountryRegion, CAST(year(f.OrderDate) AS INTEGER) AS Year, CAST(sum(f.TotalRevenue) AS DECIMAL(38,4)) AS revenue,
       count(*) AS lines, count(DISTINCT f.CustomerKey) AS customers
FROM fact_sales f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerID GROUP BY ALL
