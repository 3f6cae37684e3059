-- Orders by actual lateness and by whether they were promised within 14 days.
-- uses: delay_features
SELECT actual, predicted, count(is_late) AS total_orders
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS outcomes(actual, predicted)
LEFT JOIN delay_features ON is_late = actual AND (estimated_days <= 14)::INTEGER = predicted
GROUP BY ALL
