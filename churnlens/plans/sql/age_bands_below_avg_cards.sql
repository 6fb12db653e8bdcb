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
select age_bucket, credit_card_count, total_customers from (
    select age_bucket, credit_card_count, total_customers, avg(credit_card_count) over () as threshold
    from (select case when age between 18 and 30 then '18-30' when age between 31 and 50 then '31-50'
                      when age >= 51 then '50+' else 'Unknown' end as age_bucket,
                 cast(sum(has_credit_card) as bigint) as credit_card_count, count(*) as total_customers
          from joined group by age_bucket) g) t
where credit_card_count < threshold
