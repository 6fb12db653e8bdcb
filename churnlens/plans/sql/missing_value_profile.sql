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
select 'customerinfo' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as null_count, count(*) as row_count from customerinfo
union all
select 'customerinfo' as table_name, 'surname' as column_name, count(*) filter (where surname is null) as null_count, count(*) as row_count from customerinfo
union all
select 'customerinfo' as table_name, 'age' as column_name, count(*) filter (where age is null) as null_count, count(*) as row_count from customerinfo
union all
select 'customerinfo' as table_name, 'gender' as column_name, count(*) filter (where gender is null) as null_count, count(*) as row_count from customerinfo
union all
select 'customerinfo' as table_name, 'estimated_salary' as column_name, count(*) filter (where estimated_salary is null) as null_count, count(*) as row_count from customerinfo
union all
select 'customerinfo' as table_name, 'geography' as column_name, count(*) filter (where geography is null) as null_count, count(*) as row_count from customerinfo
union all
select 'customerinfo' as table_name, 'bank_doj' as column_name, count(*) filter (where bank_doj is null) as null_count, count(*) as row_count from customerinfo
union all
select 'bankchurn' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'credit_score' as column_name, count(*) filter (where credit_score is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'tenure' as column_name, count(*) filter (where tenure is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'balance' as column_name, count(*) filter (where balance is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'num_of_products' as column_name, count(*) filter (where num_of_products is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'has_credit_card' as column_name, count(*) filter (where has_credit_card is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'is_active_member' as column_name, count(*) filter (where is_active_member is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'exited' as column_name, count(*) filter (where exited is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'credit_card' as column_name, count(*) filter (where credit_card is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'active_customer' as column_name, count(*) filter (where active_customer is null) as null_count, count(*) as row_count from bankchurn
union all
select 'bankchurn' as table_name, 'exit_customer' as column_name, count(*) filter (where exit_customer is null) as null_count, count(*) as row_count from bankchurn
