-- Sales and purchases per employee.
, s AS (SELECT EmployeeKey, count(*) AS n, sum(TotalRevenue) AS rev FROM fact_sales WHERE EmployeeKey IS NOT NULL GROUP BY 1),
p AS (SELECT EmployeeKey, count(*) AS n, sum(TotalPurchaseCost) AS cost FROM fact_purchases WHERE EmployeeKey IS NOT NULL GROUP BY 1)
SELECT coalesce(s.EmployeeKey, p.EmployeeKey) AS EmployeeID, coalesce(s.n, 0) AS sales_lines,
       CAST(coalesce(s.rev, 0) AS DECIMAL(38,4)) AS sales_revenue, coalesce(p.n, 0) AS purchase_lines,
       CAST(coalesce(p.cost, 0) AS DECIMAL(38,4)) AS purchase_cost
FROM s FULL OUTER JOIN p ON s.EmployeeKey = p.EmployeeKey
WHERE coalesce(s.EmployeeKey, p.EmployeeKey) IN (SELECT EmployeeID FROM dim_employee)
