-- Revenue and customers per cohort (year of first order) and year.
, cells AS (SELECT CustomerKey, CAST(year(OrderDate) AS INTEGER) AS Year, sum(TotalRevenue) AS revenue, count(*) AS lines
            FROM fact_sales GROUP BY ALL),
firsts AS (SELECT CustomerKey, min(Year) AS Cohort FROM cells GROUP BY 1)
SELECT f.Cohort, c.Year, count(*) AS customers, CAST(sum(c.revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(c.lines) AS BIGINT) AS lines
FROM cells c JOIN firsts f ON c.CustomerKey = f.CustomerKey GROUP BY ALL
