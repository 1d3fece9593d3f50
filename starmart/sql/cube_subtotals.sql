-- Sales at every combination of year, category and country with All levels.
SELECT CAST(date_trunc('year', f.OrderDate) AS DATE) AS Year, p.Category, c.CountryRegion,
       CAST(GROUPING(CAST(date_trunc('year', f.OrderDate) AS DATE), p.Category, c.CountryRegion) AS INTEGER) AS level,
       CAST(sum(f.TotalRevenue) AS DECIMAL(38,4)) AS TotalRevenue, count(*) AS SalesCount,
       CAST(sum(f.FreightCost) AS DECIMAL(38,4)) AS FreightCost,
       CAST(CASE WHEN sum(f.FreightCost) >= 500 THEN sum(f.FreightCost) * 1.10 ELSE sum(f.FreightCost) END AS DECIMAL(38,4)) AS FreightWithTax
FROM fact_sales f LEFT JOIN dim_product p ON f.ProductKey = p.ProductID LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerID
GROUP BY CUBE (CAST(date_trunc('year', f.OrderDate) AS DATE), p.Category, c.CountryRegion)
