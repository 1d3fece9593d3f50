-- Count and share of each delivery status.
SELECT DeliveryStatus AS Status, count(*) AS Count, count(*) * 100.0 / sum(count(*)) OVER () AS Percent
FROM sales_view GROUP BY DeliveryStatus ORDER BY Count DESC, Status
