-- Customers scored from 5 to 1 by the part of all customers that is strictly better.
, c AS (SELECT CustomerKey, CAST(max(OrderDate) AS DATE) AS last_order, count(DISTINCT CAST(OrderDate AS DATE)) AS order_days,
               CAST(coalesce(sum(TotalRevenue), 0) AS DECIMAL(38,4)) AS revenue
        FROM fact_sales GROUP BY CustomerKey)
SELECT CustomerKey, (SELECT any_value(Company) FROM dim_customer WHERE CustomerID = CustomerKey) AS Company, last_order, order_days,
       revenue,
       CAST(5 - 5 * (rank() OVER (ORDER BY last_order DESC) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(5 - 5 * (rank() OVER (ORDER BY order_days DESC) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(5 - 5 * (rank() OVER (ORDER BY revenue DESC) - 1) // count(*) OVER () AS INTEGER) AS value
FROM c
