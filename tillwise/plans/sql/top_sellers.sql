-- The twenty best established sellers, over every pairing of an item with a review.
-- uses: delivered_items, clean_sellers, clean_reviews
SELECT seller_id,
       (row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, seller_id))::INTEGER
           AS revenue_rank,
       any_value(seller_state) AS seller_state,
       any_value(seller_city) AS seller_city,
       count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS total_revenue,
       round(100 * sum(price) / count(price)) / 100 AS avg_price,
       round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review_score
FROM delivered_items JOIN clean_sellers USING (seller_id) LEFT JOIN clean_reviews USING (order_id)
GROUP BY seller_id
HAVING count(DISTINCT order_id) >= 50
QUALIFY revenue_rank <= 20
