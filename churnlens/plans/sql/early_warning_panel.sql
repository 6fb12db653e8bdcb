-- Looks at every customer on the first day of every month.
WITH months AS (SELECT unnest(generate_series(DATE '2024-04-01', DATE '2025-04-01', INTERVAL 1 MONTH))::date AS month),
held AS (SELECT DISTINCT holding_id, customer_id, product, opened_on, closed_on, coalesce(closed_on, DATE '9999-12-31') AS ended FROM product_holdings),
present AS (
  SELECT month, customer_id, count(DISTINCT product)::int AS open_products
  FROM months JOIN held ON opened_on <= month AND month < ended GROUP BY ALL
),
closed AS (
  SELECT month, customer_id, count(*) AS closed_holdings
  FROM months JOIN held ON closed_on >= month - INTERVAL 3 MONTH AND closed_on < month GROUP BY ALL
),
later AS (
  SELECT DISTINCT month, customer_id, true AS stays
  FROM months JOIN held ON opened_on <= month + INTERVAL 3 MONTH AND month + INTERVAL 3 MONTH < ended
),
talks AS (
  SELECT month, split_part(customer_key, '_', 1) AS owner, count(*) AS contacts, count(*) FILTER (outcome = 'complaint') AS complaints
  FROM months JOIN crm_contacts ON contact_ts >= month - INTERVAL 3 MONTH AND contact_ts < month
  WHERE contains(customer_key, '_') GROUP BY ALL
),
balances AS (
  SELECT month, customer_id, balance FROM months JOIN account_updates ON event_ts < month AND load_ts < month
  QUALIFY row_number() OVER (PARTITION BY month, customer_id ORDER BY event_ts DESC, load_ts DESC, update_id DESC) = 1
)
SELECT month, customer_id, open_products, coalesce(closed_holdings, 0) AS closed_holdings, coalesce(contacts, 0) AS contacts,
  coalesce(complaints, 0) AS complaints, balance, stays IS NULL AS gone
FROM present LEFT JOIN closed USING (month, customer_id) LEFT JOIN later USING (month, customer_id)
LEFT JOIN (SELECT * EXCLUDE (owner), try_cast(owner AS bigint) AS customer_id FROM talks WHERE owner = try_cast(owner AS bigint)::varchar) USING (month, customer_id)
LEFT JOIN balances USING (month, customer_id)
