-- Values per converted text column that fail to convert.
, num AS (SELECT '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$' AS p, '^\s*([0-9]+)(\.0+)?\s*$' AS w)
SELECT 'br_orders' AS "table", 'OrderDate' AS "column", 'timestamp' AS target, count(OrderDate) AS "values",
       count(*) FILTER (WHERE OrderDate IS NOT NULL AND NOT (
           (regexp_matches(OrderDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
            AND coalesce(try_strptime(OrderDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(OrderDate, '%Y-%m-%d %H:%M:%S')) IS NOT NULL)
           OR (regexp_matches(OrderDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(OrderDate, '%m/%d/%Y') IS NOT NULL))) AS failed
FROM br_orders
UNION ALL SELECT 'br_orders', 'CustomerID', 'whole', count(CustomerID),
       count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT regexp_matches(CustomerID, (SELECT w FROM num))) FROM br_orders
UNION ALL SELECT 'br_orders', 'Freight', 'number', count(Freight),
       count(*) FILTER (WHERE Freight IS NOT NULL AND NOT regexp_matches(Freight, (SELECT p FROM num))) FROM br_orders
UNION ALL SELECT 'br_order_details', 'UnitPrice', 'number', count(UnitPrice),
       count(*) FILTER (WHERE UnitPrice IS NOT NULL AND NOT regexp_matches(UnitPrice, (SELECT p FROM num))) FROM br_order_details
UNION ALL SELECT 'br_order_details', 'Discount', 'number', count(Discount),
       count(*) FILTER (WHERE Discount IS NOT NULL AND NOT regexp_matches(Discount, (SELECT p FROM num))) FROM br_order_details
UNION ALL SELECT 'br_contacts', 'ID', 'whole', count(ID),
       count(*) FILTER (WHERE ID IS NOT NULL AND NOT regexp_matches(ID, (SELECT w FROM num))) FROM br_contacts
UNION ALL SELECT 'hq_purchase_orders', 'created_by', 'whole', count(created_by),
       count(*) FILTER (WHERE created_by IS NOT NULL AND NOT regexp_matches(created_by, (SELECT w FROM num))) FROM hq_purchase_orders
