-- Days from creation to the expected and received dates per supplier.
, l AS (SELECT h.supplier_id AS SupplierKey, CAST(h.creation_date AS DATE) AS created, CAST(h.expected_date AS DATE) AS expected,
               CAST(d.date_received AS DATE) AS received
        FROM hq_purchase_details d JOIN hq_purchase_orders h ON d.purchase_order_id = h.purchase_order_id
        WHERE h.creation_date IS NOT NULL AND h.supplier_id IN (SELECT SupplierID FROM dim_supplier)
          AND d.product_id IN (SELECT ProductID FROM dim_product))
SELECT SupplierKey, (SELECT any_value(Company) FROM dim_supplier WHERE SupplierID = SupplierKey) AS Company, count(*) AS lines,
       count(expected) AS expected_lines, avg(expected - created) AS expected_days, count(received) AS received_lines,
       avg(received - created) AS received_days, count(*) FILTER (received > expected) AS late_lines
FROM l GROUP BY SupplierKey
