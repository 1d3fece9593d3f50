-- Every raw line accounted for.
, raw AS (SELECT 'sales' AS fact, 'A' AS source, count(*) AS n FROM hq_order_details
          UNION ALL SELECT 'sales', 'B', count(*) FROM br_order_details
          UNION ALL SELECT 'purchases', 'A', count(*) FROM hq_purchase_details),
j AS (SELECT 'sales' AS fact, source, reason FROM sales_classified UNION ALL SELECT 'purchases', source, reason FROM purchases_classified)
SELECT raw.fact, raw.source, raw.n AS raw_lines, count(j.fact) AS joined_lines,
       count(*) FILTER (WHERE j.reason = 'orphan_party') AS dropped_party,
       count(*) FILTER (WHERE j.reason = 'orphan_product') AS dropped_product,
       count(*) FILTER (WHERE j.reason = 'incomplete') AS dropped_incomplete,
       count(j.fact) FILTER (WHERE j.reason IS NULL) AS loaded
FROM raw LEFT JOIN j ON raw.fact = j.fact AND raw.source = j.source GROUP BY raw.fact, raw.source, raw.n
