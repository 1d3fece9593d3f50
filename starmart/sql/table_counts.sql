-- Row count of each warehouse table.
SELECT 'dim_product' AS "table", count(*) AS "rows" FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_purchases', count(*) FROM fact_purchases
