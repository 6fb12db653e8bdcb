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
select table_name, column_name, distinct_count, distinct_count <= 20 as is_categorical,
       bool_and(distinct_count <= 20) over (partition by table_name) as all_categorical
from (
select 'customerinfo' as table_name, 'customer_id' as column_name, count(distinct customer_id) as distinct_count from customerinfo
union all
select 'customerinfo' as table_name, 'surname' as column_name, count(distinct surname) as distinct_count from customerinfo
union all
select 'customerinfo' as table_name, 'age' as column_name, count(distinct age) as distinct_count from customerinfo
union all
select 'customerinfo' as table_name, 'gender' as column_name, count(distinct gender) as distinct_count from customerinfo
union all
select 'customerinfo' as table_name, 'estimated_salary' as column_name, count(distinct estimated_salary) as distinct_count from customerinfo
union all
select 'customerinfo' as table_name, 'geography' as column_name, count(distinct geography) as distinct_count from customerinfo
union all
select 'customerinfo' as table_name, 'bank_doj' as column_name, count(distinct bank_doj) as distinct_count from customerinfo
union all
select 'bankchurn' as table_name, 'customer_id' as column_name, count(distinct customer_id) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'credit_score' as column_name, count(distinct credit_score) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'tenure' as column_name, count(distinct tenure) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'balance' as column_name, count(distinct balance) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'num_of_products' as column_name, count(distinct num_of_products) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'has_credit_card' as column_name, count(distinct has_credit_card) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'is_active_member' as column_name, count(distinct is_active_member) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'exited' as column_name, count(distinct exited) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'credit_card' as column_name, count(distinct credit_card) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'active_customer' as column_name, count(distinct active_customer) as distinct_count from bankchurn
union all
select 'bankchurn' as table_name, 'exit_customer' as column_name, count(distinct exit_customer) as distinct_count from bankchurn
union all
select 'exitcustomers' as table_name, 'exit_id' as column_name, count(distinct exit_id) as distinct_count from exitcustomers
union all
select 'exitcustomers' as table_name, 'exit_category' as column_name, count(distinct exit_category) as distinct_count from exitcustomers
) counts
