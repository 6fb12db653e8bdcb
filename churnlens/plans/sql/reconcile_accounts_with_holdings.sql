WITH held AS (
  SELECT customer_id, count(DISTINCT product) FILTER (closed_on IS NULL) AS open_products FROM product_holdings GROUP BY customer_id
),
judged AS (
  SELECT coalesce(a.customer_id, h.customer_id) AS customer_id,
    CASE WHEN a.customer_id IS NULL THEN 'no_account' WHEN h.customer_id IS NULL THEN 'no_holdings'
      WHEN exited = 1 AND open_products > 0 THEN 'left_but_open'
      WHEN exited = 0 AND open_products = 0 THEN 'stays_without_product'
      WHEN exited = 0 AND num_of_products IS DISTINCT FROM open_products THEN 'count_differs' END AS finding,
    exited, num_of_products, coalesce(open_products, 0) AS open_products
  FROM bankchurn a FULL JOIN held h ON a.customer_id = h.customer_id
)
SELECT * FROM judged WHERE finding IS NOT NULL
