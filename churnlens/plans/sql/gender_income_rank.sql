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
select geography, gender, case when count(estimated_salary) > 0 then cast(sign(cast(sum(estimated_salary) * 100 as hugeint)) * ((abs(cast(sum(estimated_salary) * 100 as hugeint)) * 2 + count(estimated_salary)) // (2 * count(estimated_salary))) as double) / 100 end as avg_income,
       cast(rank() over (partition by geography order by cast(sum(estimated_salary) as decimal(38,2)) / nullif(count(estimated_salary), 0) desc nulls last) as integer) as ranked
from customers group by geography, gender order by geography nulls last, ranked, gender nulls last
