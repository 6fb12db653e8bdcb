WITH pairs AS (
  SELECT holding_id, contact_id FROM (SELECT DISTINCT holding_id, customer_id, opened_on FROM product_holdings) h
  JOIN crm_contacts c ON starts_with(c.customer_key, h.customer_id || '_')
    AND c.contact_ts::date BETWEEN opened_on - 30 AND opened_on
  QUALIFY row_number() OVER (PARTITION BY holding_id ORDER BY contact_ts DESC, contact_id DESC) = 1
),
sales AS (SELECT contact_id, count(*) AS sales FROM pairs GROUP BY contact_id)
SELECT channel, outcome, count(*) AS contacts, count(sales) AS selling_contacts, coalesce(sum(sales), 0)::bigint AS sales,
  count(sales) / count(*) AS sale_rate
FROM crm_contacts LEFT JOIN sales USING (contact_id)
GROUP BY channel, outcome
