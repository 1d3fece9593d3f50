-- Purchases through Year > Quarter > Month > Date with subtotals.
, d AS (SELECT CAST(CreationDate AS DATE) AS Date, Quantity, UnitCost, TotalPurchaseCost FROM fact_purchases),
r AS (SELECT CAST(date_trunc('year', Date) AS DATE) AS Year, CAST(date_trunc('quarter', Date) AS DATE) AS Quarter,
             CAST(date_trunc('month', Date) AS DATE) AS Month, Date,
             GROUPING(CAST(date_trunc('year', Date) AS DATE), CAST(date_trunc('quarter', Date) AS DATE), CAST(date_trunc('month', Date) AS DATE), Date) AS g,
             CAST(sum(Quantity) AS BIGINT) AS Quantity, CAST(sum(UnitCost) AS DECIMAL(38,4)) AS UnitCost,
             CAST(sum(TotalPurchaseCost) AS DECIMAL(38,4)) AS TotalPurchaseCost, count(*) AS PurchaseCount
      FROM d GROUP BY ROLLUP (CAST(date_trunc('year', Date) AS DATE), CAST(date_trunc('quarter', Date) AS DATE), CAST(date_trunc('month', Date) AS DATE), Date))
SELECT CASE g WHEN 0 THEN 'date' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END AS level,
       Year, Quarter, Month, Date, Quantity, UnitCost, TotalPurchaseCost, PurchaseCount
FROM r
