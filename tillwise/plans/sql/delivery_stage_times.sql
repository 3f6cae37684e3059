-- Quantiles of the hours that each stage of a delivery takes.
-- uses: delivered_orders
SELECT stage, is_late, count(*) AS total_orders, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT is_late,
           date_diff('second', purchased, approved) / 3600 AS approval,
           date_diff('second', approved, handed_over) / 3600 AS handover,
           date_diff('second', handed_over, arrived) / 3600 AS transit
    FROM delivered_orders
) UNPIVOT (hours FOR stage IN (approval, handover, transit))
GROUP BY ALL
