-- The numbers of the fourteen business reports, one per row.
-- uses: business_overview, monthly_revenue, top_states, top_categories, order_status_mix
-- uses: late_delivery_rate, delivery_time_distribution, review_distribution, review_vs_delivery
-- uses: shopping_time_profile, top_sellers, payment_mix, rfm_segment_summary, executive_summary
WITH lines(report, row_key, cells) AS (
    SELECT 'business_overview', NULL, to_json(r) FROM business_overview r
    UNION ALL SELECT 'monthly_revenue', month, to_json(r) FROM monthly_revenue r
    UNION ALL SELECT 'top_states', customer_state, to_json(r) FROM top_states r
    UNION ALL SELECT 'top_categories', product_category_name, to_json(r) FROM top_categories r
    UNION ALL SELECT 'order_status_mix', order_status, to_json(r) FROM order_status_mix r
    UNION ALL SELECT 'late_delivery_rate', NULL, to_json(r) FROM late_delivery_rate r
    UNION ALL SELECT 'delivery_time_distribution', bin::VARCHAR, to_json(r)
    FROM delivery_time_distribution r
    UNION ALL SELECT 'review_distribution', review_score::VARCHAR, to_json(r)
    FROM review_distribution r
    UNION ALL SELECT 'review_vs_delivery', review_score::VARCHAR, to_json(r)
    FROM review_vs_delivery r
    UNION ALL SELECT 'shopping_time_profile', dimension || ':' || position, to_json(r)
    FROM shopping_time_profile r
    UNION ALL SELECT 'top_sellers', seller_id, to_json(r) FROM top_sellers r
    UNION ALL SELECT 'payment_mix', payment_type, to_json(r) FROM payment_mix r
    UNION ALL SELECT 'rfm_segment_summary', segment, to_json(r) FROM rfm_segment_summary r
    UNION ALL SELECT 'executive_summary', NULL, to_json(r) FROM executive_summary r
)
SELECT report, row_key, measure, (cells ->> measure)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(cells)) AS measure FROM lines)
WHERE measure NOT IN (
    'month', 'customer_state', 'product_category_name', 'order_status', 'bin', 'review_score',
    'dimension', 'position', 'label', 'seller_id', 'seller_state', 'seller_city', 'payment_type',
    'segment', 'peak_day')
