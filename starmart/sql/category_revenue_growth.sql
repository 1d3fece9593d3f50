-- Year-over-year revenue growth per category.
, r AS (SELECT Category, Year, sum(TotalRevenue) AS revenue FROM sales_view WHERE Category IS NOT NULL GROUP BY ALL)
SELECT a.Category, a.Year, CAST(a.revenue AS DECIMAL(38,4)) AS revenue, CAST(b.revenue AS DECIMAL(38,4)) AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) * 100.0 / CAST(b.revenue AS DOUBLE) END AS growth_pct
FROM r a LEFT JOIN r b ON a.Category = b.Category AND b.Year = a.Year - 1
