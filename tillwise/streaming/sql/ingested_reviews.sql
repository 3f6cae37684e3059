-- The earliest well-formed record of each review.
-- uses: csv_scan_reviews
SELECT review_id, order_id, review_score,
       coalesce(review_comment_title, 'No Title') AS review_comment_title,
       coalesce(review_comment_message, 'No Comment') AS review_comment_message,
       review_creation_date, source_row
FROM csv_scan_reviews
WHERE NOT is_malformed
QUALIFY source_row = min(source_row) OVER (PARTITION BY review_id)
