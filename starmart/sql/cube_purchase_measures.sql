-- Purchase measure group by year, category and supplier.
SELECT CAST(date_trunc('year', f.CreationDate) AS DATE) AS Year, p.Category, f.SupplierKey AS SupplierID, s.Company AS Supplier,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity, CAST(sum(f.UnitCost) AS DECIMAL(38,4)) AS UnitCost,
       CAST(sum(f.TotalPurchaseCost) AS DECIMAL(38,4)) AS TotalPurchaseCost, count(*) AS PurchaseCount
FROM fact_purchases f LEFT JOIN dim_product p ON f.ProductKey = p.ProductID LEFT JOIN dim_supplier s ON f.SupplierKey = s.SupplierID
GROUP BY ALL
