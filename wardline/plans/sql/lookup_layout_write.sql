with ids (table_name, slice, id) as (
    select 'admissions', year(admission_date)::text, admission_id from admissions
    union all select 'patients', blood_type, patient_id from patients
    union all select 'treatments', 'all', treatment_id from treatments
    union all select 'billing', 'all', bill_id from billing
)
select table_name, slice, count(*) as row_count, min(id) as min_id, max(id) as max_id from ids group by all
