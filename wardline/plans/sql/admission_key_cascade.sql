with key_map as (
    select admission_id as old_admission_id,
           (select max(admission_id) from admissions) + row_number() over (order by admission_date, admission_id)
               as new_admission_id
    from admissions
    where hospital_id = (select min(hospital_id) from admissions)
), keyed (table_name, row_id, old_admission_id) as (
    select 'admissions', admission_id, admission_id from admissions
    union all select 'treatments', treatment_id, admission_id from treatments
    union all select 'billing', bill_id, admission_id from billing
)
select * from keyed join key_map using (old_admission_id)
