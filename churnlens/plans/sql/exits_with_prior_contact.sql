-- clean customers (one row per id, date read, '?' removed), repaired accounts, and their join
with customers as (
    select customer_id, replace(surname, '?', '') as surname, age, gender, estimated_salary, geography,
           case when regexp_full_match(bank_doj, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                then cast(try_strptime(bank_doj, '%Y-%m-%d') as date) end as bank_doj
    from (select distinct * from customerinfo) delivered
),
accounts as (
    select customer_id, credit_score, tenure, balance, num_of_products, has_credit_card,
           case when exited = 1 and is_active_member = 1 then 0 else is_active_member end as is_active_member,
           exited, credit_card, active_customer, exit_customer
    from bankchurn
),
joined as (select * from customers join accounts using (customer_id))
select cast(year(d) as integer) as exit_year, cast(month(d) as integer) as exit_month,
       count(*) as exited_customers, count(*) filter (where contacted) as contacted_before_exit,
       cast(count(*) filter (where contacted) as double) / nullif(count(*), 0) as contacted_share
from (
    select f.customer_id, (date '1970-01-01' + cast(floor(epoch(f.exit_ts) / 86400) as integer)) as d,
           exists (select 1 from crm_contacts k join customers c
                     on k.customer_key = cast(c.customer_id as varchar) || '_' || c.surname
                   where c.customer_id = f.customer_id
                     and k.contact_ts <= f.exit_ts and k.contact_ts >= f.exit_ts - interval 30 day) as contacted
    from (select customer_id, min(event_ts) as exit_ts from account_updates where exited = 1 group by customer_id) f
) e
group by exit_year, exit_month order by exit_year, exit_month
