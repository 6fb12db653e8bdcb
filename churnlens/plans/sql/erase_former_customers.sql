WITH due AS (
  SELECT a.customer_id, max(closed_on) AS left_on FROM bankchurn a JOIN product_holdings h ON h.customer_id = a.customer_id
  WHERE exited = 1 GROUP BY a.customer_id HAVING count(*) = count(closed_on) AND max(closed_on) <= DATE '2020-06-30'
)
SELECT customer_id, left_on,
  (SELECT count(*) FROM customerinfo t WHERE t.customer_id = d.customer_id) AS customer_rows,
  (SELECT count(*) FROM bankchurn t WHERE t.customer_id = d.customer_id) AS account_rows,
  (SELECT count(*) FROM account_updates t WHERE t.customer_id = d.customer_id) AS update_rows,
  (SELECT count(*) FROM product_holdings t WHERE t.customer_id = d.customer_id) AS holding_rows,
  (SELECT count(*) FROM crm_contacts t WHERE starts_with(t.customer_key, d.customer_id || '_')) AS contact_rows
FROM due d
