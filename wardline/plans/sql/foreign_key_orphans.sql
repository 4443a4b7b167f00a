with parents (parent_table, child_column, ids) as (
    select 'hospitals', 'hospital_id', list(hospital_id) from hospitals
    union all select 'departments', 'department_id', list(department_id) from departments
    union all select 'doctors', 'doctor_id', list(doctor_id) from doctors
    union all select 'patients', 'patient_id', list(patient_id) from patients
    union all select 'insurance_providers', 'provider_id', list(provider_id) from insurance_providers
    union all select 'admissions', 'admission_id', list(admission_id) from admissions
), children (child_table, child_column, used) as (
    select 'departments', 'hospital_id', list(hospital_id) from departments
    union all select 'doctors', 'hospital_id', list(hospital_id) from doctors
    union all select 'doctors', 'department_id', list(department_id) from doctors
    union all select 'admissions', 'patient_id', list(patient_id) from admissions
    union all select 'admissions', 'hospital_id', list(hospital_id) from admissions
    union all select 'admissions', 'doctor_id', list(doctor_id) from admissions
    union all select 'admissions', 'department_id', list(department_id) from admissions
    union all select 'admission_changes', 'patient_id', list(patient_id) from admission_changes
    union all select 'admission_changes', 'hospital_id', list(hospital_id) from admission_changes
    union all select 'admission_changes', 'doctor_id', list(doctor_id) from admission_changes
    union all select 'admission_changes', 'department_id', list(department_id) from admission_changes
    union all select 'treatments', 'admission_id', list(admission_id) from treatments
    union all select 'billing', 'admission_id', list(admission_id) from billing
    union all select 'billing', 'provider_id', list(provider_id) from billing
    union all select 'bill_submissions', 'admission_id', list(admission_id) from bill_submissions
    union all select 'bill_submissions', 'provider_id', list(provider_id) from bill_submissions
), missing as (
    from (select child_table, child_column, unnest(used) as id from children)
    anti join (select child_column, unnest(ids) as id from parents) using (child_column, id)
), sizes as (
    select child_table, child_column, parent_table, coalesce(len(used), 0) as child_rows,
           coalesce(len(used) - list_count(used), 0) as null_rows
    from children join parents using (child_column)
)
select sizes.*, count(id) as orphan_rows, count(distinct id) as orphan_keys
from sizes left join missing using (child_table, child_column)
group by all
