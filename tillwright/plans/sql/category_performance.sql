-- The 20 categories with most revenue, and their share of the revenue of all categories.
-- An order counts once in every category that it touches; unique_customers counts accounts.
WITH baskets AS (
    SELECT
        order_id,
        category_english AS category,
        count(*) AS lines,
        sum(price) AS revenue,
        count(freight) AS freight_lines,
        sum(freight) AS freight
    FROM fact_order_items JOIN dim_products USING (product_id)
    GROUP BY ALL
),
-- The narrower types leave the quotients enough decimal places to be rounded exactly.
categories AS (
    SELECT
        category,
        count(*) AS total_orders,
        count(DISTINCT customer_id) AS unique_customers,
        sum(lines) AS lines,
        CAST(sum(revenue) AS DECIMAL(18, 2)) AS total_revenue,
        sum(freight_lines) AS freight_lines,
        CAST(sum(freight) AS DECIMAL(18, 2)) AS freight
    FROM baskets JOIN fact_orders USING (order_id)
    WHERE is_delivered
    GROUP BY category
)
SELECT
    category,
    total_orders,
    unique_customers,
    total_revenue,
    round(total_revenue / lines, 2) AS avg_item_price,
    round(try_divide(freight, freight_lines), 2) AS avg_freight,
    round(100 * total_revenue / sum(total_revenue) OVER (), 2) AS revenue_share_pct
FROM categories
ORDER BY total_revenue DESC, category
LIMIT 20
