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
select geography, num_churned_customers, avg_balance,
       cast(rank() over (order by num_churned_customers desc, avg_balance desc nulls last) as integer) as location_rank
from (select geography, count(*) as num_churned_customers, case when count(balance) > 0 then cast(sign(cast(sum(balance) * 100 as hugeint)) * ((abs(cast(sum(balance) * 100 as hugeint)) * 2 + count(balance)) // (2 * count(balance))) as double) / 100 end as avg_balance
      from joined where exited = 1 group by geography) g
order by location_rank, geography nulls last
