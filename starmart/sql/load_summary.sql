-- Closing figures of the load.
SELECT count(*) AS total_orders, CAST(coalesce(sum(TotalRevenue), 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(TotalRevenue) AS DOUBLE) / nullif(count(*), 0) AS avg_revenue,
       count(*) FILTER (WHERE TaxRate > 0) AS taxed_orders
FROM fact_sales
