-- High-freight total without and with tax.
SELECT 'Without Tax' AS Type, CAST(coalesce(sum(FreightCost), 0) AS DECIMAL(38,4)) AS Amount FROM sales_view WHERE FreightCost >= 500
UNION ALL
SELECT 'With Tax', CAST(coalesce(sum(FreightWithTax), 0) AS DECIMAL(38,4)) FROM sales_view WHERE FreightCost >= 500
