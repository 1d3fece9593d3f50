-- Line-by-line freight tax against tax on the month's summed freight.
, m AS (SELECT Year, Month, CAST(coalesce(sum(FreightCost), 0) AS DECIMAL(38,4)) AS freight,
               CAST(coalesce(sum(FreightTax), 0) AS DECIMAL(38,4)) AS row_tax FROM sales_view GROUP BY Year, Month)
SELECT Year, Month, freight, row_tax,
       CAST(CASE WHEN freight >= 500 THEN freight * 0.10 ELSE 0 END AS DECIMAL(38,4)) AS cell_tax,
       CAST(CASE WHEN freight >= 500 THEN freight * 0.10 ELSE 0 END - row_tax AS DECIMAL(38,4)) AS difference
FROM m ORDER BY Year, Month
