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
select k.channel, k.outcome, count(*) as customers, count(*) filter (where j.exited = 1) as churned_customers,
       cast(count(*) filter (where j.exited = 1) as double) / nullif(count(*), 0) as churn_rate
from joined j
join (select distinct customer_key, channel, outcome from crm_contacts where customer_key is not null) k
  on k.customer_key = cast(j.customer_id as varchar) || '_' || j.surname
group by k.channel, k.outcome
