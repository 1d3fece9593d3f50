-- Delivery rate per category and month.
SELECT Year, Month, Category, count(*) AS lines, CAST(sum(IsDelivered) AS BIGINT) AS delivered,
       CAST(sum(IsDelivered) AS DOUBLE) * 100.0 / count(*) AS delivery_rate
FROM sales_view WHERE Category IS NOT NULL GROUP BY Year, Month, Category ORDER BY Year, Month, Category
