-- How many people have one, two, or three and more delivered orders, largest group first.
-- Orders are counted per account first, so that a very busy account reaches the join as one row.
WITH accounts AS (
    SELECT customer_id, count(*) AS orders FROM fact_orders WHERE is_delivered GROUP BY customer_id
),
people AS (
    SELECT least(sum(orders), 3) AS tier
    FROM accounts JOIN dim_customers USING (customer_id)
    GROUP BY unique_customer_id
),
tiers AS (SELECT tier, count(*) AS customer_count FROM people GROUP BY tier)
SELECT
    elt(int(tier), 'One-time buyer', 'Returning buyer', 'Loyal buyer') AS customer_type,
    customer_count,
    round(CAST(100 * customer_count AS DECIMAL(20)) / sum(customer_count) OVER (), 2) AS percentage
FROM tiers
ORDER BY customer_count DESC, customer_type
