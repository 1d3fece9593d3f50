-- Sales measure group by year, category and employee.
SELECT CAST(date_trunc('year', f.OrderDate) AS DATE) AS Year, p.Category, f.EmployeeKey AS EmployeeID,
       CASE WHEN f.EmployeeKey IS NULL THEN 'Unknown' ELSE e.LastName END AS Employee,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity, CAST(sum(f.UnitPrice) AS DECIMAL(38,4)) AS UnitPrice,
       CAST(sum(CAST(f.Discount AS DECIMAL(20,8))) AS DOUBLE) AS Discount, CAST(sum(CAST(f.TaxRate AS DECIMAL(20,8))) AS DOUBLE) AS TaxRate,
       CAST(sum(f.TotalRevenue) AS DECIMAL(38,4)) AS TotalRevenue, CAST(sum(f.FreightCost) AS DECIMAL(38,4)) AS FreightCost,
       count(*) AS SalesCount, count(f.TotalRevenue) AS OrderCount,
       CAST(CASE WHEN sum(f.FreightCost) >= 500 THEN sum(f.FreightCost) * 1.10 ELSE sum(f.FreightCost) END AS DECIMAL(38,4)) AS FreightWithTax
FROM fact_sales f LEFT JOIN dim_product p ON f.ProductKey = p.ProductID LEFT JOIN dim_employee e ON f.EmployeeKey = e.EmployeeID
GROUP BY ALL
