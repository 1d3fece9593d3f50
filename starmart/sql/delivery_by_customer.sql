-- Ten customer companies with the most lines, with delivery counts and rate.
SELECT CustomerCompany, CAST(sum(IsDelivered) AS BIGINT) AS Delivered, count(*) - CAST(sum(IsDelivered) AS BIGINT) AS NotDelivered,
       count(*) AS Total, CAST(round_even(CAST(sum(IsDelivered) AS DECIMAL(20,0)) * 100 / CAST(count(*) AS DECIMAL(20,0)), 1) AS DOUBLE) AS DeliveryRate
FROM sales_view WHERE CustomerCompany IS NOT NULL GROUP BY CustomerCompany ORDER BY Total DESC, CustomerCompany LIMIT 10
