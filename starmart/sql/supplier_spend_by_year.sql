-- Spend per supplier and year, ranked within the year.
, c AS (SELECT SupplierKey, CAST(year(CreationDate) AS INTEGER) AS Year, count(*) AS lines,
               CAST(sum(Quantity) AS BIGINT) AS quantity, CAST(sum(TotalPurchaseCost) AS DECIMAL(38,4)) AS cost
        FROM fact_purchases GROUP BY ALL)
SELECT c.SupplierKey, c.Year, s.Company, c.lines, c.quantity, c.cost,
       CAST(row_number() OVER (PARTITION BY c.Year ORDER BY c.cost DESC, c.SupplierKey) AS INTEGER) AS rank
FROM c LEFT JOIN dim_supplier s ON c.SupplierKey = s.SupplierID
