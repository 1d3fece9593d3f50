-- First-in-first-out margin: the units of every sales line meet those of every purchase line of the product in their queues.
, b AS (SELECT ProductKey, UnitCost, Quantity,
               sum(Quantity) OVER (PARTITION BY ProductKey ORDER BY CreationDate, UnitCost ROWS UNBOUNDED PRECEDING) AS last
        FROM fact_purchases WHERE Quantity > 0),
s AS (SELECT row_number() OVER () AS line, ProductKey, CAST(year(OrderDate) AS INTEGER) AS Year, Quantity, TotalRevenue,
             sum(Quantity) OVER (PARTITION BY ProductKey ORDER BY OrderDate ROWS UNBOUNDED PRECEDING) AS last
      FROM fact_sales WHERE Quantity > 0),
c AS (SELECT s.line, sum(least(s.last, b.last) - greatest(s.last - s.Quantity, b.last - b.Quantity)) AS units,
             sum((least(s.last, b.last) - greatest(s.last - s.Quantity, b.last - b.Quantity)) * b.UnitCost) AS cost
      FROM s JOIN b ON s.ProductKey = b.ProductKey AND s.last > b.last - b.Quantity AND b.last > s.last - s.Quantity GROUP BY s.line)
SELECT ProductKey, Year, (SELECT any_value(ProductName) FROM dim_product WHERE ProductID = ProductKey) AS ProductName,
       CAST(sum(Quantity) AS BIGINT) AS units, CAST(coalesce(sum(TotalRevenue), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(sum(c.units), 0) AS BIGINT) AS costed_units, CAST(coalesce(sum(c.cost), 0) AS DECIMAL(38,4)) AS cost,
       CASE WHEN coalesce(sum(c.units), 0) = sum(Quantity)
            THEN CAST(coalesce(sum(TotalRevenue), 0) - sum(c.cost) AS DECIMAL(38,4)) END AS margin
FROM s LEFT JOIN c USING (line) GROUP BY ProductKey, Year
