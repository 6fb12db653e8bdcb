WITH counts AS (
  SELECT customer_id, num_of_products, max(num_of_products) OVER (
    PARTITION BY customer_id ORDER BY event_ts, load_ts, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
  FROM (SELECT DISTINCT * FROM account_updates)
),
fell AS (SELECT DISTINCT customer_id FROM counts WHERE num_of_products < highest)
SELECT customer_id IN (SELECT customer_id FROM fell) AS product_count_fell, count(*) AS total_customers,
  count(*) FILTER (exited = 1) AS churned_customers, count(*) FILTER (exited = 1) / count(*) AS churn_rate
FROM bankchurn GROUP BY product_count_fell
