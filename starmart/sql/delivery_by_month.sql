-- Lines per month and delivery status, in calendar order.
SELECT MonthYear, DeliveryStatus, count(*) AS Count FROM sales_view
GROUP BY Year, Month, MonthYear, DeliveryStatus ORDER BY Year, Month, DeliveryStatus
