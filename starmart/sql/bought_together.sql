-- The five products that share the most orders with each product.
, b AS (SELECT DISTINCT * FROM (
          SELECT 'A' AS source, order_id AS o, product_id AS p FROM hq_order_details
          UNION ALL SELECT 'B', OrderID, ProductID + (SELECT o FROM product_offset) FROM br_order_details)
        WHERE p IN (SELECT ProductID FROM dim_product)),
pairs AS (SELECT x.p AS ProductID, y.p AS OtherID, count(*) AS orders
          FROM b x JOIN b y ON x.source = y.source AND x.o = y.o AND x.p <> y.p GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY orders DESC, OtherID) AS INTEGER) AS rank FROM pairs)
SELECT ProductID, rank, OtherID, orders, orders / (SELECT count(*) FROM b WHERE b.p = ranked.ProductID) AS share
FROM ranked WHERE rank <= 5
