-- Sales and purchase measures per product and month.
, s AS (SELECT ProductKey AS ProductID, CAST(date_trunc('month', OrderDate) AS DATE) AS Month,
               CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS SalesRevenue, CAST(sum(Quantity) AS BIGINT) AS SalesQuantity, count(*) AS SalesCount
        FROM fact_sales GROUP BY ALL),
p AS (SELECT ProductKey AS ProductID, CAST(date_trunc('month', CreationDate) AS DATE) AS Month,
             CAST(sum(TotalPurchaseCost) AS DECIMAL(38,4)) AS PurchaseCost, CAST(sum(Quantity) AS BIGINT) AS PurchaseQuantity, count(*) AS PurchaseCount
      FROM fact_purchases GROUP BY ALL)
SELECT coalesce(s.ProductID, p.ProductID) AS ProductID, coalesce(s.Month, p.Month) AS Month, s.SalesRevenue, s.SalesQuantity,
       s.SalesCount, p.PurchaseCost, p.PurchaseQuantity, p.PurchaseCount
FROM s FULL OUTER JOIN p ON s.ProductID IS NOT DISTINCT FROM p.ProductID AND s.Month = p.Month
