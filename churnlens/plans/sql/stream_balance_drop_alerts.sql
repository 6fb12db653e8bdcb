-- Pairs every change with all others of the customer in the week before it.
WITH known AS (SELECT DISTINCT update_id, customer_id, event_ts, balance FROM account_updates WHERE balance IS NOT NULL)
SELECT u.update_id, u.customer_id, u.event_ts, u.balance, max(p.balance) AS peak_balance
FROM known u JOIN known p ON p.customer_id = u.customer_id AND p.event_ts < u.event_ts AND p.event_ts >= u.event_ts - INTERVAL 168 HOURS
GROUP BY ALL HAVING max(p.balance) > 0 AND 2 * u.balance <= max(p.balance)
