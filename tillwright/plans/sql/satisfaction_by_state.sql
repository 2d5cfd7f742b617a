-- An example for `tillwright sql`: how much does a late delivery cost in review score, by state?
WITH scores AS (
    SELECT order_id, count(review_score) AS answers, sum(review_score) AS points
    FROM reviews
    GROUP BY order_id
)
SELECT
    nullif(state, '') AS customer_state,
    date(order_delivered_customer_date) > date(order_estimated_delivery_date) AS was_late,
    count(*) AS reviewed_orders,
    sum(points) / sum(answers) AS avg_review_score
FROM fact_orders JOIN scores USING (order_id) JOIN dim_customers USING (customer_id)
WHERE is_delivered AND answers > 0
GROUP BY ALL
ORDER BY customer_state, was_late
