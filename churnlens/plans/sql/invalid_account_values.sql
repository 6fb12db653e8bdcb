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
select customer_id, 'score_out_of_range' as rule from bankchurn
  where credit_score is not null and credit_score not between 300 and 850
union all
select customer_id, 'bad_flag' from bankchurn
  where (has_credit_card is not null and has_credit_card not in (0, 1))
     or (is_active_member is not null and is_active_member not in (0, 1))
     or (exited is not null and exited not in (0, 1))
union all
select customer_id, 'exited_and_active' from bankchurn where exited = 1 and is_active_member = 1
union all
select customer_id, 'label_mismatch' from bankchurn
  where credit_card is distinct from (case when has_credit_card = 1 then 'Card Holder' when has_credit_card = 0 then 'No Card' end)
     or active_customer is distinct from (case when is_active_member = 1 then 'Active Member' when is_active_member = 0 then 'Inactive Member' end)
     or exit_customer is distinct from (case when exited = 1 then 'Exit' when exited = 0 then 'Retain' end)
