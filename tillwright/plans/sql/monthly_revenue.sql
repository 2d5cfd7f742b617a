-- Orders, accounts, revenue and freight for each month with sales, oldest first.
-- avg_order_value is the mean price of a line. Lines are totalled before the join, so that an
-- order with very many of them is shared among tasks.
WITH order_totals AS (
    SELECT order_id, count(*) AS lines, sum(price) AS revenue, sum(freight) AS freight
    FROM fact_order_items
    GROUP BY order_id
)
SELECT
    year(purchase_date) AS year,
    month(purchase_date) AS month,
    date_format(min(purchase_date), 'MMMM') AS month_name,
    count(*) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    sum(revenue) AS total_revenue,
    -- The narrower type leaves the quotient enough decimal places to be rounded exactly.
    round(CAST(sum(revenue) AS DECIMAL(20, 2)) / sum(lines), 2) AS avg_order_value,
    sum(freight) AS total_freight
FROM fact_orders JOIN order_totals USING (order_id)
WHERE is_delivered AND purchase_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
