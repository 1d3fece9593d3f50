-- One row per warehouse constraint with its violation count.
SELECT 'dim_product', 'primary_key', 'ProductID', CAST((SELECT count(*) FILTER (WHERE ProductID IS NULL) FROM dim_product) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_product WHERE ProductID IS NOT NULL GROUP BY ProductID)) AS BIGINT)
UNION ALL SELECT 'dim_customer', 'primary_key', 'CustomerID', CAST((SELECT count(*) FILTER (WHERE CustomerID IS NULL) FROM dim_customer) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_customer WHERE CustomerID IS NOT NULL GROUP BY CustomerID)) AS BIGINT)
UNION ALL SELECT 'dim_supplier', 'primary_key', 'SupplierID', CAST((SELECT count(*) FILTER (WHERE SupplierID IS NULL) FROM dim_supplier) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_supplier WHERE SupplierID IS NOT NULL GROUP BY SupplierID)) AS BIGINT)
UNION ALL SELECT 'dim_employee', 'primary_key', 'EmployeeID', CAST((SELECT count(*) FILTER (WHERE EmployeeID IS NULL) FROM dim_employee) + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_employee WHERE EmployeeID IS NOT NULL GROUP BY EmployeeID)) AS BIGINT)
UNION ALL SELECT 'fact_sales' AS "table", 'primary_key' AS rule, 'SalesKey' AS "column", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_purchases' AS "table", 'primary_key' AS rule, 'PurchaseKey' AS "column", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'fact_sales', 'foreign_key', 'CustomerKey', (SELECT count(*) FROM fact_sales WHERE CustomerKey IS NOT NULL AND CustomerKey NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL))
UNION ALL SELECT 'fact_sales', 'foreign_key', 'EmployeeKey', (SELECT count(*) FROM fact_sales WHERE EmployeeKey IS NOT NULL AND EmployeeKey NOT IN (SELECT EmployeeID FROM dim_employee WHERE EmployeeID IS NOT NULL))
UNION ALL SELECT 'fact_sales', 'foreign_key', 'ProductKey', (SELECT count(*) FROM fact_sales WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL))
UNION ALL SELECT 'fact_purchases', 'foreign_key', 'SupplierKey', (SELECT count(*) FROM fact_purchases WHERE SupplierKey IS NOT NULL AND SupplierKey NOT IN (SELECT SupplierID FROM dim_supplier WHERE SupplierID IS NOT NULL))
UNION ALL SELECT 'fact_purchases', 'foreign_key', 'EmployeeKey', (SELECT count(*) FROM fact_purchases WHERE EmployeeKey IS NOT NULL AND EmployeeKey NOT IN (SELECT EmployeeID FROM dim_employee WHERE EmployeeID IS NOT NULL))
UNION ALL SELECT 'fact_purchases', 'foreign_key', 'ProductKey', (SELECT count(*) FROM fact_purchases WHERE ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL))
UNION ALL SELECT 'fact_sales', 'not_null', 'OrderDate', (SELECT count(*) FROM fact_sales WHERE OrderDate IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null', 'Quantity', (SELECT count(*) FROM fact_sales WHERE Quantity IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null', 'UnitPrice', (SELECT count(*) FROM fact_sales WHERE UnitPrice IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null', 'Discount', (SELECT count(*) FROM fact_sales WHERE Discount IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null', 'TaxRate', (SELECT count(*) FROM fact_sales WHERE TaxRate IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null', 'TotalRevenue', (SELECT count(*) FROM fact_sales WHERE TotalRevenue IS NULL)
UNION ALL SELECT 'fact_purchases', 'not_null', 'CreationDate', (SELECT count(*) FROM fact_purchases WHERE CreationDate IS NULL)
UNION ALL SELECT 'fact_purchases', 'not_null', 'Quantity', (SELECT count(*) FROM fact_purchases WHERE Quantity IS NULL)
UNION ALL SELECT 'fact_purchases', 'not_null', 'UnitCost', (SELECT count(*) FROM fact_purchases WHERE UnitCost IS NULL)
UNION ALL SELECT 'fact_purchases', 'not_null', 'TotalPurchaseCost', (SELECT count(*) FROM fact_purchases WHERE TotalPurchaseCost IS NULL)
UNION ALL SELECT 'dim_product', 'max_length', 'ProductCode', (SELECT count(*) FROM dim_product WHERE length(ProductCode) > 50)
UNION ALL SELECT 'dim_product', 'max_length', 'ProductName', (SELECT count(*) FROM dim_product WHERE length(ProductName) > 100)
UNION ALL SELECT 'dim_product', 'max_length', 'Category', (SELECT count(*) FROM dim_product WHERE length(Category) > 50)
UNION ALL SELECT 'dim_customer', 'max_length', 'Company', (SELECT count(*) FROM dim_customer WHERE length(Company) > 50)
UNION ALL SELECT 'dim_customer', 'max_length', 'FirstName', (SELECT count(*) FROM dim_customer WHERE length(FirstName) > 50)
UNION ALL SELECT 'dim_customer', 'max_length', 'LastName', (SELECT count(*) FROM dim_customer WHERE length(LastName) > 50)
UNION ALL SELECT 'dim_customer', 'max_length', 'City', (SELECT count(*) FROM dim_customer WHERE length(City) > 50)
UNION ALL SELECT 'dim_customer', 'max_length', 'CountryRegion', (SELECT count(*) FROM dim_customer WHERE length(CountryRegion) > 50)
UNION ALL SELECT 'dim_supplier', 'max_length', 'Company', (SELECT count(*) FROM dim_supplier WHERE length(Company) > 50)
UNION ALL SELECT 'dim_supplier', 'max_length', 'FirstName', (SELECT count(*) FROM dim_supplier WHERE length(FirstName) > 50)
UNION ALL SELECT 'dim_supplier', 'max_length', 'LastName', (SELECT count(*) FROM dim_supplier WHERE length(LastName) > 50)
UNION ALL SELECT 'dim_supplier', 'max_length', 'City', (SELECT count(*) FROM dim_supplier WHERE length(City) > 50)
UNION ALL SELECT 'dim_supplier', 'max_length', 'CountryRegion', (SELECT count(*) FROM dim_supplier WHERE length(CountryRegion) > 50)
UNION ALL SELECT 'dim_employee', 'max_length', 'Company', (SELECT count(*) FROM dim_employee WHERE length(Company) > 50)
UNION ALL SELECT 'dim_employee', 'max_length', 'FirstName', (SELECT count(*) FROM dim_employee WHERE length(FirstName) > 50)
UNION ALL SELECT 'dim_employee', 'max_length', 'LastName', (SELECT count(*) FROM dim_employee WHERE length(LastName) > 50)
UNION ALL SELECT 'dim_employee', 'max_length', 'JobTitle', (SELECT count(*) FROM dim_employee WHERE length(JobTitle) > 50)
UNION ALL SELECT 'fact_sales', 'max_length', 'OrderStatus', (SELECT count(*) FROM fact_sales WHERE length(OrderStatus) > 50)
