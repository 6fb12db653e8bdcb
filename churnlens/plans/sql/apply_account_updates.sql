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
select coalesce(b.customer_id, l.customer_id) as customer_id,
       case when l.customer_id is not null then l.credit_score else b.credit_score end as credit_score,
       case when l.customer_id is not null then l.tenure else b.tenure end as tenure,
       case when l.customer_id is not null then l.balance else b.balance end as balance,
       case when l.customer_id is not null then l.num_of_products else b.num_of_products end as num_of_products,
       case when l.customer_id is not null then l.has_credit_card else b.has_credit_card end as has_credit_card,
       case when l.customer_id is not null then l.is_active_member else b.is_active_member end as is_active_member,
       case when l.customer_id is not null then l.exited else b.exited end as exited,
       case when l.customer_id is not null then case when l.has_credit_card = 1 then 'Card Holder' when l.has_credit_card = 0 then 'No Card' end else b.credit_card end as credit_card,
       case when l.customer_id is not null then case when l.is_active_member = 1 then 'Active Member' when l.is_active_member = 0 then 'Inactive Member' end else b.active_customer end as active_customer,
       case when l.customer_id is not null then case when l.exited = 1 then 'Exit' when l.exited = 0 then 'Retain' end else b.exit_customer end as exit_customer,
       l.event_ts as last_event_ts
from bankchurn b full outer join (select customer_id, update_id, event_ts, load_ts, credit_score, tenure, balance, num_of_products, has_credit_card, is_active_member, exited
from account_updates
qualify row_number() over (partition by customer_id order by event_ts desc, load_ts desc, update_id desc) = 1) l
  on b.customer_id = l.customer_id
