-- Revenue against purchase cost per category and year.
, s AS (SELECT CAST(year(f.OrderDate) AS INTEGER) AS Year, p.Category, sum(f.TotalRevenue) AS revenue
        FROM fact_sales f LEFT JOIN dim_product p ON f.ProductKey = p.ProductID GROUP BY ALL),
c AS (SELECT CAST(year(f.CreationDate) AS INTEGER) AS Year, p.Category, sum(f.TotalPurchaseCost) AS cost
      FROM fact_purchases f LEFT JOIN dim_product p ON f.ProductKey = p.ProductID GROUP BY ALL)
SELECT coalesce(s.Year, c.Year) AS Year, coalesce(s.Category, c.Category) AS Category,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,4)) AS revenue, CAST(coalesce(c.cost, 0) AS DECIMAL(38,4)) AS cost,
       CAST(coalesce(s.revenue, 0) - coalesce(c.cost, 0) AS DECIMAL(38,4)) AS margin
FROM s FULL OUTER JOIN c ON s.Year = c.Year AND s.Category IS NOT DISTINCT FROM c.Category
