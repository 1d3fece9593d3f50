-- One row per day between the first and last fact day.
, span AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT CAST(OrderDate AS DATE) AS d FROM fact_sales
                                                   UNION ALL SELECT CAST(CreationDate AS DATE) FROM fact_purchases)),
days AS (SELECT CAST(g AS DATE) AS Date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(g) WHERE span.lo IS NOT NULL)
SELECT Date, CAST(date_trunc('year', Date) AS DATE) AS Year, CAST(date_trunc('quarter', Date) AS DATE) AS Quarter,
       CAST(date_trunc('month', Date) AS DATE) AS Month, CAST(dayofyear(Date) AS INTEGER) AS DayOfYear,
       CAST(Date - CAST(date_trunc('quarter', Date) AS DATE) + 1 AS INTEGER) AS DayOfQuarter,
       CAST(dayofmonth(Date) AS INTEGER) AS DayOfMonth, CAST(month(Date) AS INTEGER) AS MonthOfYear,
       CAST((month(Date) - 1) % 3 + 1 AS INTEGER) AS MonthOfQuarter, CAST(quarter(Date) AS INTEGER) AS QuarterOfYear
FROM days
