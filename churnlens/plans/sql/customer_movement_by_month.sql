-- Looks at every customer on every first day of a month.
WITH held AS (SELECT DISTINCT customer_id, opened_on, coalesce(closed_on, DATE '9999-12-31') AS ended FROM product_holdings),
bounds AS (
  SELECT date_trunc('month', min(opened_on)) AS first, date_trunc('month', greatest(max(opened_on), max(closed_on))) AS last FROM product_holdings
),
days AS (SELECT unnest(generate_series(first, last + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::date AS day FROM bounds),
present AS (SELECT DISTINCT day, customer_id FROM days JOIN held ON opened_on <= day AND day < ended),
changes AS (
  SELECT coalesce(a.day, (b.day - INTERVAL 1 MONTH)::date) AS month, a.customer_id AS opening, b.customer_id AS closing
  FROM present a FULL JOIN present b ON b.customer_id = a.customer_id AND b.day = a.day + INTERVAL 1 MONTH
)
SELECT day AS month, count(opening) AS opening_customers, count(opening) FILTER (closing IS NULL) AS lost_customers,
  count(closing) FILTER (opening IS NULL) AS gained_customers, count(closing) AS closing_customers,
  count(opening) FILTER (closing IS NULL) / nullif(count(opening), 0) AS churn_rate
FROM days LEFT JOIN changes ON month = day
WHERE day <= (SELECT last FROM bounds)
GROUP BY day ORDER BY day
