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
select cast(year(d) as integer) as event_year, cast(month(d) as integer) as event_month, channel,
       count(*) as updates, cast(count(*) as double) / sum(count(*)) over (partition by year(d), month(d)) as share_of_month
from (select (date '1970-01-01' + cast(floor(epoch(event_ts) / 86400) as integer)) as d, channel from (select distinct on (update_id) * from account_updates) u) x
group by year(d), month(d), channel order by event_year, event_month, channel nulls last
