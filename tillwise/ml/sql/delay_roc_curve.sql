-- Late and on-time orders at or above each approval time.
-- uses: delay_features
SELECT DISTINCT seconds AS threshold_seconds,
       (sum(is_late) OVER slower)::BIGINT AS true_positives,
       (sum(1 - is_late) OVER slower)::BIGINT AS false_positives,
       true_positives / nullif(sum(is_late) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - is_late) OVER (), 0) AS fpr
FROM (SELECT is_late, round(approval_hours * 3600)::BIGINT AS seconds FROM delay_features)
WINDOW slower AS (ORDER BY seconds DESC)
