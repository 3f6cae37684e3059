-- Every active seller, with each item, order and review counted once.
-- uses: delivered_items, clean_sellers, clean_reviews
WITH scores AS (
    SELECT seller_id, round(100 * sum(review_score) / count(review_score)) / 100 AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM delivered_items)
    JOIN clean_reviews USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, any_value(seller_state) AS seller_state,
       row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, seller_id) AS revenue_rank,
       count(*) AS items_sold,
       coalesce(sum(price), 0)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (is_late = 1) AS late_orders,
       any_value(score) AS avg_review_score
FROM delivered_items JOIN clean_sellers USING (seller_id) LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
