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
select u.update_id, u.customer_id, u.event_ts,
       case when k.customer_id is null then 'unknown_customer'
            when u.exited is null then 'exited_missing'
            when (u.has_credit_card is not null and u.has_credit_card not in (0, 1)) or (u.is_active_member is not null and u.is_active_member not in (0, 1)) or (u.exited is not null and u.exited not in (0, 1)) then 'bad_flag'
            when u.credit_score is not null and u.credit_score not between 300 and 850 then 'score_out_of_range' end as reason
from (select distinct on (update_id) * from account_updates) u
left join (select distinct customer_id from bankchurn) k on k.customer_id = u.customer_id
