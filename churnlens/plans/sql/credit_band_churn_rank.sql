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
select case when credit_score between 800 and 850 then 'Excellent'
         when credit_score between 740 and 799 then 'Very Good'
         when credit_score between 670 and 739 then 'Good'
         when credit_score between 580 and 669 then 'Fair'
         when credit_score between 300 and 579 then 'Poor'
         else 'Unknown' end as credit_score_category, count(*) as num_churned_customers,
       cast(dense_rank() over (order by count(*) desc) as integer) as credit_rank
from accounts where exit_customer = 'Exit' group by credit_score_category
order by credit_rank, credit_score_category
