with found as (
    from patients where lower(strip_accents(full_name)) like '%' || lower(strip_accents('QUÓR_ANE')) || '%'
), stays as (
    from admissions semi join found using (patient_id)
)
select 'patients' as source_table, patient_id as row_id, patient_id, null::bigint as admission_id,
       dob as record_date, full_name as description, null::decimal(12, 2) as amount
from found
union all
select 'admissions', admission_id, patient_id, admission_id, admission_date, medical_condition, null from stays
union all
select 'treatments', treatment_id, patient_id, admission_id, treatment_date, treatment_name, treatment_cost
from treatments join stays using (admission_id)
union all
select 'billing', bill_id, patient_id, admission_id, payment_date, payment_status, total_amount
from billing join stays using (admission_id)
union all
select 'audit_log', log_id, patient_id, admission_id, make_timestamp(epoch_us(changed_at))::date, notes, null
from audit_log join stays on record_id = admission_id
where table_name = 'Admissions'
