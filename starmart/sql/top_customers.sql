-- Ten customer companies with the most revenue.
SELECT CustomerCompany AS Customer, CAST(sum(TotalRevenue) AS DECIMAL(38,4)) AS Revenue, count(*) AS Orders
FROM sales_view WHERE CustomerCompany IS NOT NULL GROUP BY CustomerCompany
ORDER BY Revenue DESC, Customer LIMIT 10
