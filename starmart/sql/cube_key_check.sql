-- Dimension key and date relationship checks of the cube.
, span AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT CAST(OrderDate AS DATE) AS d FROM fact_sales
                                                   UNION ALL SELECT CAST(CreationDate AS DATE) FROM fact_purchases)),
dim_date AS (SELECT CAST(g AS DATE) AS Date, CAST(date_trunc('year', g) AS DATE) AS Year,
                    CAST(date_trunc('quarter', g) AS DATE) AS Quarter, CAST(date_trunc('month', g) AS DATE) AS Month
             FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(g) WHERE span.lo IS NOT NULL)
SELECT 'dim_product' AS dimension, 'null_key' AS rule, 'ProductID' AS attribute, (SELECT count(*) FROM dim_product WHERE ProductID IS NULL) AS violations
UNION ALL SELECT 'dim_product', 'duplicate_key', 'ProductID', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_product WHERE ProductID IS NOT NULL GROUP BY ProductID)) AS BIGINT)
UNION ALL SELECT 'dim_customer' AS dimension, 'null_key' AS rule, 'CustomerID' AS attribute, (SELECT count(*) FROM dim_customer WHERE CustomerID IS NULL) AS violations
UNION ALL SELECT 'dim_customer', 'duplicate_key', 'CustomerID', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_customer WHERE CustomerID IS NOT NULL GROUP BY CustomerID)) AS BIGINT)
UNION ALL SELECT 'dim_supplier' AS dimension, 'null_key' AS rule, 'SupplierID' AS attribute, (SELECT count(*) FROM dim_supplier WHERE SupplierID IS NULL) AS violations
UNION ALL SELECT 'dim_supplier', 'duplicate_key', 'SupplierID', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_supplier WHERE SupplierID IS NOT NULL GROUP BY SupplierID)) AS BIGINT)
UNION ALL SELECT 'dim_employee' AS dimension, 'null_key' AS rule, 'EmployeeID' AS attribute, (SELECT count(*) FROM dim_employee WHERE EmployeeID IS NULL) AS violations
UNION ALL SELECT 'dim_employee', 'duplicate_key', 'EmployeeID', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_employee WHERE EmployeeID IS NOT NULL GROUP BY EmployeeID)) AS BIGINT)
UNION ALL SELECT 'dim_date' AS dimension, 'null_key' AS rule, 'Date' AS attribute, (SELECT count(*) FROM dim_date WHERE Date IS NULL) AS violations
UNION ALL SELECT 'dim_date', 'duplicate_key', 'Date', CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE Date IS NOT NULL GROUP BY Date)) AS BIGINT)
UNION ALL SELECT 'dim_date', 'missing_member', 'fact_sales.OrderDate', (SELECT count(DISTINCT CAST(OrderDate AS DATE)) FROM fact_sales WHERE CAST(OrderDate AS DATE) NOT IN (SELECT Date FROM dim_date WHERE Date IS NOT NULL))
UNION ALL SELECT 'dim_customer', 'missing_member', 'fact_sales.CustomerKey', (SELECT count(DISTINCT CustomerKey) FROM fact_sales WHERE CustomerKey NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL))
UNION ALL SELECT 'dim_employee', 'missing_member', 'fact_sales.EmployeeKey', (SELECT count(DISTINCT EmployeeKey) FROM fact_sales WHERE EmployeeKey NOT IN (SELECT EmployeeID FROM dim_employee WHERE EmployeeID IS NOT NULL))
UNION ALL SELECT 'dim_product', 'missing_member', 'fact_sales.ProductKey', (SELECT count(DISTINCT ProductKey) FROM fact_sales WHERE ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL))
UNION ALL SELECT 'dim_date', 'missing_member', 'fact_purchases.CreationDate', (SELECT count(DISTINCT CAST(CreationDate AS DATE)) FROM fact_purchases WHERE CAST(CreationDate AS DATE) NOT IN (SELECT Date FROM dim_date WHERE Date IS NOT NULL))
UNION ALL SELECT 'dim_supplier', 'missing_member', 'fact_purchases.SupplierKey', (SELECT count(DISTINCT SupplierKey) FROM fact_purchases WHERE SupplierKey NOT IN (SELECT SupplierID FROM dim_supplier WHERE SupplierID IS NOT NULL))
UNION ALL SELECT 'dim_employee', 'missing_member', 'fact_purchases.EmployeeKey', (SELECT count(DISTINCT EmployeeKey) FROM fact_purchases WHERE EmployeeKey NOT IN (SELECT EmployeeID FROM dim_employee WHERE EmployeeID IS NOT NULL))
UNION ALL SELECT 'dim_product', 'missing_member', 'fact_purchases.ProductKey', (SELECT count(DISTINCT ProductKey) FROM fact_purchases WHERE ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL))
UNION ALL SELECT 'dim_date', 'many_parents', 'Month', (SELECT count(*) FROM (SELECT Month FROM dim_date GROUP BY Month HAVING count(DISTINCT Quarter) > 1))
UNION ALL SELECT 'dim_date', 'many_parents', 'Quarter', (SELECT count(*) FROM (SELECT Quarter FROM dim_date GROUP BY Quarter HAVING count(DISTINCT Year) > 1))
