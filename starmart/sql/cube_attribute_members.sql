-- Members of each descriptive attribute with the dimension rows that have them.
, m AS (SELECT 'customer' AS dimension, unnest(['FirstName', 'LastName', 'City', 'CountryRegion']) AS attribute,
               unnest([FirstName, LastName, City, CountryRegion]) AS member FROM dim_customer
        UNION ALL SELECT 'supplier', unnest(['FirstName', 'LastName', 'City', 'CountryRegion']),
               unnest([FirstName, LastName, City, CountryRegion]) FROM dim_supplier
        UNION ALL SELECT 'product', unnest(['ProductCode', 'Category', 'StandardCost', 'ListPrice', 'ReorderLevel']),
               unnest([ProductCode, Category, CAST(StandardCost AS VARCHAR), CAST(ListPrice AS VARCHAR), CAST(ReorderLevel AS VARCHAR)])
               FROM dim_product
        UNION ALL SELECT 'employee', unnest(['Company', 'FirstName', 'JobTitle']), unnest([Company, FirstName, JobTitle]) FROM dim_employee)
SELECT dimension, attribute, member, count(*) AS members FROM m GROUP BY ALL
