-- Sales through Year > Quarter > Month > Date with subtotals.
, d AS (SELECT CAST(OrderDate AS DATE) AS Date, TotalRevenue, FreightCost FROM fact_sales),
r AS (SELECT CAST(date_trunc('year', Date) AS DATE) AS Year, CAST(date_trunc('quarter', Date) AS DATE) AS Quarter,
             CAST(date_trunc('month', Date) AS DATE) AS Month, Date,
             GROUPING(CAST(date_trunc('year', Date) AS DATE), CAST(date_trunc('quarter', Date) AS DATE), CAST(date_trunc('month', Date) AS DATE), Date) AS g,
             CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS TotalRevenue, count(*) AS SalesCount,
             CAST(sum(FreightCost) AS DECIMAL(38,4)) AS FreightCost
      FROM d GROUP BY ROLLUP (CAST(date_trunc('year', Date) AS DATE), CAST(date_trunc('quarter', Date) AS DATE), CAST(date_trunc('month', Date) AS DATE), Date))
SELECT CASE g WHEN 0 THEN 'date' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END AS level,
       Year, Quarter, Month, Date, TotalRevenue, SalesCount, FreightCost,
       CAST(CASE WHEN FreightCost >= 500 THEN FreightCost * 1.10 ELSE FreightCost END AS DECIMAL(38,4)) AS FreightWithTax
FROM r
