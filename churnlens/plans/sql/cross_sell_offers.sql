WITH held AS (SELECT DISTINCT customer_id, product FROM product_holdings WHERE closed_on IS NULL),
holders AS (SELECT product, count(*) AS n FROM held GROUP BY product),
rates AS (
  SELECT a.product AS held, b.product AS offer,
    (SELECT count(*) FROM held x JOIN held y USING (customer_id) WHERE x.product = a.product AND y.product = b.product) / a.n AS rate
  FROM holders a CROSS JOIN holders b
),
options AS (
  SELECT h.customer_id, offer, rate, held FROM held h JOIN rates ON held = h.product
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.customer_id = h.customer_id AND o.product = offer)
)
SELECT customer_id, offer, rate AS score, held AS because_of FROM options
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rate DESC, offer, held) = 1
