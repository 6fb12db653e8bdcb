WITH people AS (
  SELECT DISTINCT CAST(customer_id AS varchar) AS id, replace(surname, '?', '') AS surname FROM customerinfo
),
parts AS (
  SELECT *, CASE WHEN contains(customer_key, '_') THEN split_part(customer_key, '_', 1) END AS id,
    substr(customer_key, instr(customer_key, '_') + 1) AS name
  FROM crm_contacts
),
judged AS (
  SELECT contact_id, customer_key, p.id || '_' || surname AS right_key,
    CASE WHEN customer_key IS NULL THEN 'missing' WHEN p.id IS NULL THEN 'unknown_customer'
      WHEN customer_key = p.id || '_' || surname THEN 'valid'
      WHEN lower(trim(replace(name, '?', ''))) = lower(trim(surname)) THEN 'repaired'
      ELSE 'name_differs' END AS status
  FROM parts LEFT JOIN people p USING (id)
)
SELECT contact_id, customer_key, CASE WHEN status IN ('valid', 'repaired') THEN right_key END AS repaired_key, status FROM judged
