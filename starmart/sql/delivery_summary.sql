-- Delivered and undelivered lines with shares.
SELECT count(*) AS total_lines, CAST(coalesce(sum(IsDelivered), 0) AS BIGINT) AS delivered,
       count(*) - CAST(coalesce(sum(IsDelivered), 0) AS BIGINT) AS not_delivered,
       coalesce(CAST(sum(IsDelivered) AS DOUBLE) * 100.0 / nullif(count(*), 0), 0.0) AS delivered_pct,
       100.0 - coalesce(CAST(sum(IsDelivered) AS DOUBLE) * 100.0 / nullif(count(*), 0), 0.0) AS not_delivered_pct
FROM sales_view
