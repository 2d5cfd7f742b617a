-- Every review with the revenue and the categories of the order that it is about.
-- Lines are totalled per order before they meet the reviews, so a large order with many reviews
-- does not multiply. The second order_id is null for a review of an unknown order.
WITH baskets AS (
    SELECT order_id, sum(price) AS revenue, sort_array(collect_set(category_english)) AS categories
    FROM fact_order_items LEFT JOIN dim_products USING (product_id)
    GROUP BY order_id
),
orders AS (
    SELECT order_id, revenue, categories FROM fact_orders LEFT JOIN baskets USING (order_id)
)
SELECT review_id, reviews.order_id, review_score, orders.order_id,
       coalesce(review_comment_title, 'N/A') AS title,
       coalesce(review_comment_message, '') AS message,
       revenue, coalesce(categories, array()) AS categories
-- A null-safe join has shuffles of its own, in which Spark can split an order with many reviews.
FROM reviews
LEFT JOIN orders ON reviews.order_id <=> orders.order_id AND orders.order_id IS NOT NULL
