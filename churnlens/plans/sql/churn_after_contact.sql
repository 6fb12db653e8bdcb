WITH latest AS (
  SELECT split_part(customer_key, '_', 1) AS owner, max(contact_ts) AS latest
  FROM crm_contacts WHERE contains(customer_key, '_') AND contact_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY owner
)
SELECT CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(latest)) / 86400000000) AS int) AS days_since_contact,
  count(*) AS total_customers, count(*) FILTER (exited = 1) AS churned_customers, count(*) FILTER (exited = 1) / count(*) AS churn_rate
FROM bankchurn LEFT JOIN latest ON owner = CAST(customer_id AS varchar)
GROUP BY days_since_contact ORDER BY days_since_contact
