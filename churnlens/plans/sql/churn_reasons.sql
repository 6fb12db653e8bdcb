WITH leavers AS (
    SELECT customer_id, coalesce(balance, 0) AS balance FROM bankchurn WHERE exited = 1
),
ranked AS (
    SELECT customer_id, close_reason, rank() OVER (PARTITION BY customer_id ORDER BY closed_on DESC) AS place
    FROM product_holdings WHERE closed_on IS NOT NULL
),
reasons AS (SELECT DISTINCT customer_id, close_reason FROM ranked WHERE place = 1)
SELECT close_reason, count(*) AS customers,
       count(*)::DOUBLE / (SELECT count(*) FROM leavers) AS customer_share,
       sum(balance)::DECIMAL(28, 2) AS lost_balance
FROM leavers LEFT JOIN reasons USING (customer_id)
GROUP BY close_reason
