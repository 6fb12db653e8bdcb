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
select tenure, at_risk, exits,
       product(1 - cast(exits as double) / at_risk) over (order by tenure rows between unbounded preceding and current row) as survival
from (select tenure, cast(sum(count(*)) over (order by tenure desc rows between unbounded preceding and current row) as bigint) as at_risk,
             count(*) filter (where exited = 1) as exits
      from accounts where tenure is not null group by tenure) g
order by tenure
