-- Twenty product names with the most revenue, revenue as money text.
, top AS (
  SELECT ProductName AS Product, sum(TotalRevenue) AS rev, CAST(sum(Quantity) AS BIGINT) AS QuantitySold,
         count(*) AS NumberOfOrders
  FROM sales_view WHERE ProductName IS NOT NULL GROUP BY ProductName ORDER BY rev DESC, Product LIMIT 20),
cents AS (SELECT *, rev * 100 AS y, floor(rev * 100) AS f FROM top)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, Product) AS INTEGER) AS position, Product,
       '$' || format('{:,.2f}', CAST(CASE WHEN y - f > 0.5 THEN f + 1 WHEN y - f < 0.5 THEN f
                                          WHEN f % 2 = 0 THEN f ELSE f + 1 END AS DOUBLE) / 100) AS Revenue,
       QuantitySold, NumberOfOrders
FROM cents ORDER BY position
