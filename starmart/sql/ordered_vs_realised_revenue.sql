-- Ordered against delivered revenue per year.
SELECT Year, CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS ordered,
       CAST(coalesce(sum(TotalRevenue) FILTER (WHERE IsDelivered = 1), 0) AS DECIMAL(38,4)) AS realised,
       coalesce(CAST(coalesce(sum(TotalRevenue) FILTER (WHERE IsDelivered = 1), 0) AS DOUBLE) * 100.0
                / nullif(CAST(sum(TotalRevenue) AS DOUBLE), 0), 0.0) AS realised_pct
FROM sales_view GROUP BY Year ORDER BY Year
