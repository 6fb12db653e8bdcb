WITH people AS (SELECT DISTINCT * FROM customerinfo),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, load_ts DESC, update_id DESC) AS place
  FROM account_updates
),
products AS (
  SELECT customer_id, list_sort(list_distinct(list(product))) AS open_products
  FROM product_holdings WHERE closed_on IS NULL GROUP BY customer_id
),
reached AS (
  SELECT split_part(customer_key, '_', 1) AS owner, count(*) AS contacts, max(contact_ts) AS last_contact_ts
  FROM crm_contacts WHERE contains(customer_key, '_') GROUP BY owner
),
joined AS (
  SELECT p.customer_id, replace(surname, '?', '') AS surname, geography,
    CASE WHEN regexp_full_match(bank_doj, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(bank_doj AS date) END AS joined_on,
    CASE WHEN l.customer_id IS NOT NULL THEN l.tenure ELSE a.tenure END AS tenure,
    CASE WHEN l.customer_id IS NOT NULL THEN l.balance ELSE a.balance END AS balance,
    CASE WHEN l.customer_id IS NOT NULL THEN l.num_of_products ELSE a.num_of_products END AS num_of_products,
    CASE WHEN l.customer_id IS NOT NULL THEN l.exited ELSE a.exited END AS exited,
    coalesce(open_products, []) AS open_products, coalesce(contacts, 0) AS contacts, last_contact_ts
  FROM people p
  LEFT JOIN (SELECT * FROM latest WHERE place = 1) l ON l.customer_id = p.customer_id
  LEFT JOIN bankchurn a ON a.customer_id = p.customer_id
  LEFT JOIN products h ON h.customer_id = p.customer_id
  LEFT JOIN reached r ON r.owner = CAST(p.customer_id AS varchar)
)
SELECT customer_id, surname, geography, joined_on, tenure, balance, num_of_products, exited,
  CASE WHEN tenure < 4 AND num_of_products = 1 THEN 'High' WHEN tenure >= 4 AND num_of_products > 1 THEN 'Low' ELSE 'Medium' END AS churn_risk,
  open_products, contacts, last_contact_ts
FROM joined
