-- Products at or below their reorder level, counting what is on order.
, s AS (SELECT p.id AS ProductID, p.product_name AS ProductName, p.discontinued, p.reorder_level AS ReorderLevel,
               coalesce((SELECT sum(quantity) FROM hq_purchase_details d WHERE d.product_id = p.id AND posted_to_inventory), 0)
                 - coalesce((SELECT sum(quantity) FROM hq_order_details d WHERE d.product_id = p.id), 0) AS on_hand,
               coalesce((SELECT sum(quantity) FROM hq_purchase_details d
                         WHERE d.product_id = p.id AND posted_to_inventory IS NOT TRUE), 0) AS on_order
        FROM hq_products p
        UNION ALL
        SELECT ProductID + (SELECT o FROM product_offset), ProductName, Discontinued, ReorderLevel, coalesce(UnitsInStock, 0),
               coalesce(UnitsOnOrder, 0) FROM br_products)
SELECT ProductID, ProductName, on_hand, on_order, ReorderLevel FROM s
WHERE NOT discontinued AND on_hand + on_order <= ReorderLevel
