-- The ROC area by the rank-sum formula, with tied values at their mean rank.
-- uses: delay_features
WITH ranked AS (
    SELECT feature, is_late,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM (SELECT is_late, COLUMNS(* EXCLUDE (order_id, is_late))::DOUBLE FROM delay_features)
        UNPIVOT (value FOR feature IN (* EXCLUDE (is_late)))
    WINDOW rising AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
       count(*) FILTER (is_late = 1) AS positives,
       count(*) FILTER (is_late = 0) AS negatives,
       (sum(mean_rank * is_late) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM unnest(['approval_hours', 'estimated_days', 'purchase_hour', 'purchase_month',
             'purchase_dayofweek']) AS listed(feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
