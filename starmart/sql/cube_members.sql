-- Members of each dimension with captions, numbered by key.
, m AS (SELECT 'customer' AS dimension, CustomerID AS member_key, Company AS caption FROM dim_customer
        UNION ALL SELECT 'supplier', SupplierID, Company FROM dim_supplier
        UNION ALL SELECT 'product', ProductID, ProductName FROM dim_product
        UNION ALL SELECT 'employee', EmployeeID, LastName FROM dim_employee)
SELECT dimension, member_key, caption, row_number() OVER (PARTITION BY dimension ORDER BY member_key) AS position FROM m
