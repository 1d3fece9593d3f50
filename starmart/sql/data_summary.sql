-- Record counts and order date range.
SELECT (SELECT count(*) FROM sales_view) AS all_sales, (SELECT count(*) FROM purchases_view) AS all_purchases,
       (SELECT count(*) FROM sales_view) AS filtered_sales,
       (SELECT min(OrderDate) FROM sales_view) AS first_order, (SELECT max(OrderDate) FROM sales_view) AS last_order
