WITH counting AS (
  SELECT * FROM (SELECT DISTINCT * FROM account_updates)
  QUALIFY row_number() OVER (PARTITION BY customer_id, event_ts ORDER BY load_ts DESC, update_id DESC) = 1
),
states AS (
  SELECT customer_id, event_ts, credit_score, tenure, balance, num_of_products, has_credit_card, is_active_member, exited,
    {'a': credit_score, 'b': tenure, 'c': balance, 'd': num_of_products, 'e': has_credit_card, 'f': is_active_member, 'g': exited} AS state
  FROM counting
),
started AS (
  SELECT * FROM states
  WINDOW account AS (PARTITION BY customer_id ORDER BY event_ts)
  QUALIFY row_number() OVER account = 1 OR state IS DISTINCT FROM lag(state) OVER account
)
SELECT customer_id, event_ts AS valid_from, lead(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS valid_to,
  credit_score, tenure, balance, num_of_products, has_credit_card, is_active_member, exited
FROM started
