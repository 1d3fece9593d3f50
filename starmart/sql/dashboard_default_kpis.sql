-- Headline figures over the latest three years with sales.
, latest AS (SELECT DISTINCT Year FROM sales_view WHERE Year IS NOT NULL ORDER BY Year DESC LIMIT 3)
SELECT CAST(coalesce(sum(TotalRevenue), 0) AS DECIMAL(38,4)) AS total_revenue, count(*) AS total_orders,
       CAST(coalesce(sum(IsDelivered), 0) AS BIGINT) AS delivered_orders,
       coalesce(CAST(sum(IsDelivered) AS DOUBLE) * 100.0 / nullif(count(*), 0), 0.0) AS delivery_rate,
       coalesce(CAST(sum(TotalRevenue) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_order_value,
       count(*) FILTER (WHERE FreightCost >= 500) AS high_freight_orders,
       CAST(coalesce(sum(FreightTax), 0) AS DECIMAL(38,4)) AS freight_tax
FROM sales_view WHERE Year IN (SELECT Year FROM latest)
