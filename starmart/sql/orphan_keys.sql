-- Fact key values without a dimension member, before repair.
SELECT 'fact_sales' AS fact, 'CustomerKey' AS "column", count(DISTINCT CustomerKey) AS missing_keys, count(*) AS lines,
       coalesce(list_sort((SELECT list(v) FROM (SELECT DISTINCT CustomerKey AS v FROM sales_lines
                 WHERE CustomerKey IS NOT NULL AND CustomerKey NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL) ORDER BY v LIMIT 10))), []) AS smallest
FROM sales_lines WHERE CustomerKey IS NOT NULL AND CustomerKey NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL)
UNION ALL
SELECT 'fact_sales' AS fact, 'EmployeeKey' AS "column", count(DISTINCT EmployeeKey) AS missing_keys, count(*) AS lines,
       coalesce(list_sort((SELECT list(v) FROM (SELECT DISTINCT EmployeeKey AS v FROM sales_lines
                 WHERE EmployeeKey IS NOT NULL AND EmployeeKey NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL) ORDER BY v LIMIT 10))), []) AS smallest
FROM sales_lines WHERE EmployeeKey IS NOT NULL AND EmployeeKey NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL)
UNION ALL
SELECT 'fact_sales' AS fact, 'ProductKey' AS "column", count(DISTINCT ProductKey) AS missing_keys, count(*) AS lines,
       coalesce(list_sort((SELECT list(v) FROM (SELECT DISTINCT ProductKey AS v FROM sales_lines
                 WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL) ORDER BY v LIMIT 10))), []) AS smallest
FROM sales_lines WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL)
UNION ALL
SELECT 'fact_purchases' AS fact, 'SupplierKey' AS "column", count(DISTINCT SupplierKey) AS missing_keys, count(*) AS lines,
       coalesce(list_sort((SELECT list(v) FROM (SELECT DISTINCT SupplierKey AS v FROM purchase_lines
                 WHERE SupplierKey IS NOT NULL AND SupplierKey NOT IN (SELECT SupplierID FROM dim_supplier WHERE SupplierID IS NOT NULL) ORDER BY v LIMIT 10))), []) AS smallest
FROM purchase_lines WHERE SupplierKey IS NOT NULL AND SupplierKey NOT IN (SELECT SupplierID FROM dim_supplier WHERE SupplierID IS NOT NULL)
UNION ALL
SELECT 'fact_purchases' AS fact, 'EmployeeKey' AS "column", count(DISTINCT EmployeeKey) AS missing_keys, count(*) AS lines,
       coalesce(list_sort((SELECT list(v) FROM (SELECT DISTINCT EmployeeKey AS v FROM purchase_lines
                 WHERE EmployeeKey IS NOT NULL AND EmployeeKey NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL) ORDER BY v LIMIT 10))), []) AS smallest
FROM purchase_lines WHERE EmployeeKey IS NOT NULL AND EmployeeKey NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL)
UNION ALL
SELECT 'fact_purchases' AS fact, 'ProductKey' AS "column", count(DISTINCT ProductKey) AS missing_keys, count(*) AS lines,
       coalesce(list_sort((SELECT list(v) FROM (SELECT DISTINCT ProductKey AS v FROM purchase_lines
                 WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL) ORDER BY v LIMIT 10))), []) AS smallest
FROM purchase_lines WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL)
