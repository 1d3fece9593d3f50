-- Each category's share of revenue per customer country and year.
, mix AS (SELECT c.CountryRegion, CAST(year(f.OrderDate) AS INTEGER) AS Year, p.Category,
                CAST(sum(f.TotalRevenue) AS DECIMAL(38,4)) AS revenue
         FROM fact_sales f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerID
         LEFT JOIN dim_product p ON f.ProductKey = p.ProductID GROUP BY ALL)
SELECT CountryRegion, Year, Category, revenue,
       coalesce(CAST(revenue AS DOUBLE) * 100.0 / nullif(CAST(sum(revenue) OVER (PARTITION BY CountryRegion, Year) AS DOUBLE), 0), 0.0) AS share_pct
FROM mix
