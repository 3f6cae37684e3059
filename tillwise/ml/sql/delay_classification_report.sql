-- Precision, recall and F1 of the short-promise rule.
-- uses: delay_confusion_matrix
WITH counts AS (
    SELECT name,
           sum(total_orders) FILTER (actual = class AND predicted = class) AS hits,
           sum(total_orders) FILTER (predicted = class) AS claimed,
           sum(total_orders) FILTER (actual = class) AS n
    FROM delay_confusion_matrix, (VALUES (0, 'On Time'), (1, 'Late')) AS named(class, name)
    GROUP BY ALL
), classes AS (
    SELECT *, coalesce(hits / nullif(claimed, 0), 0) AS p, coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(n / nullif(sum(n) OVER (), 0), 0) AS share
    FROM counts
)
SELECT name AS label, p AS "precision", r AS recall, f AS f1, n::BIGINT AS support,
       (SELECT coalesce(sum(hits) / nullif(sum(n), 0), 0) FROM counts) AS accuracy
FROM (
    SELECT name, p, r, f, n FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(n)
    FROM classes
)
