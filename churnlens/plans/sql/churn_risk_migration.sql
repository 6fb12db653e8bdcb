-- Looks up every customer's latest change before every month's start.
WITH bounds AS (SELECT date_trunc('month', min(event_ts)) AS first, date_trunc('month', max(event_ts)) AS last FROM account_updates),
days AS (SELECT unnest(generate_series(first, last + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::date AS day FROM bounds),
states AS (
  SELECT day, customer_id, CASE WHEN exited = 1 THEN 'Exited' WHEN tenure < 4 AND num_of_products = 1 THEN 'High'
    WHEN tenure >= 4 AND num_of_products > 1 THEN 'Low' ELSE 'Medium' END AS tier
  FROM days JOIN account_updates ON event_ts < day
  QUALIFY row_number() OVER (PARTITION BY day, customer_id ORDER BY event_ts DESC, load_ts DESC, update_id DESC) = 1
)
SELECT a.day AS month, a.tier AS from_tier, b.tier AS to_tier, count(*) AS customers,
  count(*) / sum(count(*)) OVER (PARTITION BY a.day, a.tier) AS share
FROM states a JOIN states b ON b.customer_id = a.customer_id AND b.day = a.day + INTERVAL 1 MONTH
GROUP BY a.day, a.tier, b.tier ORDER BY a.day, a.tier, b.tier
