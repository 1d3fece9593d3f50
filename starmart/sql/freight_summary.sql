-- High-freight lines against all lines.
SELECT count(*) AS total_lines, count(*) FILTER (WHERE FreightCost >= 500) AS high_freight_lines,
       CAST(coalesce(sum(FreightCost) FILTER (WHERE FreightCost >= 500), 0) AS DECIMAL(38,4)) AS high_freight_cost,
       CAST(coalesce(sum(FreightTax) FILTER (WHERE FreightCost >= 500), 0) AS DECIMAL(38,4)) AS high_freight_tax,
       CAST(coalesce(sum(FreightWithTax) FILTER (WHERE FreightCost >= 500), 0) AS DECIMAL(38,4)) AS high_freight_with_tax
FROM sales_view
