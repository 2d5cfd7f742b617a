-- Every buyer's quartile score for recency, frequency and spend (4 is best), and their segment.
--
-- ntile() would sort all people in one task. This finds the nine people who close a quartile and
-- compares everyone with them, by the method of tillwright.functions.ranking.
WITH order_totals AS (
    SELECT order_id, sum(price) AS revenue FROM fact_order_items GROUP BY order_id
),
accounts AS (
    SELECT customer_id, max(purchase_date) AS last_date, count(*) AS orders, sum(revenue) AS revenue
    FROM fact_orders JOIN order_totals USING (order_id)
    WHERE is_delivered
    GROUP BY customer_id
),
measured AS (
    SELECT
        unique_customer_id AS id,
        max(last_date) AS last_date,
        sum(orders) AS frequency,
        sum(revenue) AS monetary
    FROM accounts JOIN dim_customers USING (customer_id)
    GROUP BY unique_customer_id
),
-- One sort key per measure, ascending from worst to best. An unknown date comes last, and ties go
-- by the person's id, null last.
people AS (
    SELECT
        *,
        coalesce(unix_date(last_date), double('Infinity')) AS freshness,
        named_struct('value', freshness, 'anonymous', id IS NULL, 'id', id) AS r_key,
        named_struct('value', double(frequency), 'anonymous', id IS NULL, 'id', id) AS f_key,
        named_struct('value', double(monetary), 'anonymous', id IS NULL, 'id', id) AS m_key
    FROM measured
),
orderings AS (SELECT posexplode(array(r_key, f_key, m_key)) AS (measure, sort_key) FROM people),
ranges AS (
    SELECT measure, count(*) AS size, min(sort_key) AS low, max(sort_key) AS high
    FROM (
        SELECT *, spark_partition_id() AS range_id
        FROM (SELECT /*+ REPARTITION_BY_RANGE(measure, sort_key) */ * FROM orderings)
    )
    GROUP BY measure, range_id
),
-- For each range and quartile: where in the range the quartile's last person would stand.
quartile_ends AS (
    SELECT
        measure, quartile, size, low, high,
        quartile * (total DIV 4) + least(quartile, total % 4) - before AS position
    FROM (
        SELECT
            *,
            sum(size) OVER (PARTITION BY measure) AS total,
            sum(size) OVER (PARTITION BY measure ORDER BY low) - size AS before
        FROM ranges
    )
    LATERAL VIEW explode(array(1, 2, 3)) AS quartile
),
-- Only nine ranges hold such a person, so only they are broadcast and only their keys are sorted.
candidates AS (
    SELECT /*+ BROADCAST(quartile_ends) */
        measure, sort_key, position,
        row_number() OVER (PARTITION BY measure, quartile ORDER BY sort_key) AS nth
    FROM orderings JOIN quartile_ends USING (measure)
    WHERE position BETWEEN 1 AND size AND sort_key BETWEEN low AND high
),
nine_cuts AS (
    SELECT sort_array(collect_list(struct(measure, sort_key))).sort_key AS cuts
    FROM candidates
    WHERE nth = position
),
scored AS (
    SELECT
        id AS unique_customer_id,
        bigint(datediff((SELECT max(purchase_date) FROM fact_orders), last_date)) AS recency_days,
        frequency,
        monetary,
        1L + int(r_key > cuts[0]) + int(r_key > cuts[1]) + int(r_key > cuts[2]) AS r_score,
        1L + int(f_key > cuts[3]) + int(f_key > cuts[4]) + int(f_key > cuts[5]) AS f_score,
        1L + int(m_key > cuts[6]) + int(m_key > cuts[7]) + int(m_key > cuts[8]) AS m_score,
        r_score + f_score + m_score AS total_rfm_score
    FROM (SELECT *, (SELECT cuts FROM nine_cuts) AS cuts FROM people)
)
SELECT
    *,
    CASE
        WHEN total_rfm_score >= 10 THEN 'Champion'
        WHEN total_rfm_score >= 7 THEN 'Loyal'
        WHEN total_rfm_score >= 5 THEN 'At Risk'
        ELSE 'Lost'
    END AS rfm_segment
FROM scored
ORDER BY total_rfm_score DESC, unique_customer_id NULLS LAST
