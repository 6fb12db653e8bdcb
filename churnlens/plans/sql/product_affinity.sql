WITH held AS (
  SELECT DISTINCT customer_id, product, opened_on, coalesce(closed_on, DATE '9999-12-31') AS ended
  FROM product_holdings WHERE closed_on IS NULL OR opened_on < closed_on
),
holders AS (SELECT product, count(DISTINCT customer_id) AS n FROM held GROUP BY product),
pairs AS (
  SELECT a.product, b.product AS with_product, count(DISTINCT a.customer_id) AS customers
  FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product <> b.product AND a.opened_on < b.ended AND b.opened_on < a.ended
  GROUP BY a.product, b.product
)
SELECT p.product, with_product, customers, customers / a.n AS confidence,
  (customers / a.n) / (b.n / (SELECT count(DISTINCT customer_id) FROM held)) AS lift
FROM pairs p JOIN holders a ON a.product = p.product JOIN holders b ON b.product = with_product
ORDER BY customers DESC, p.product, with_product
