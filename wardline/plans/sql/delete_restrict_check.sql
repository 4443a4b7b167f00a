with blocked (parent_table, parent_id, blocking_rows) as (
    select 'hospitals', hospital_id,
           (select count(*) from departments where hospital_id = p.hospital_id)
           + (select count(*) from doctors where hospital_id = p.hospital_id)
           + (select count(*) from admissions where hospital_id = p.hospital_id)
    from hospitals p
    union all
    select 'departments', department_id,
           (select count(*) from doctors where department_id = p.department_id)
           + (select count(*) from admissions where department_id = p.department_id)
    from departments p
    union all
    select 'doctors', doctor_id, (select count(*) from admissions where doctor_id = p.doctor_id) from doctors p
    union all
    select 'patients', patient_id, (select count(*) from admissions where patient_id = p.patient_id) from patients p
    union all
    select 'admissions', admission_id,
           (select count(*) from treatments where admission_id = p.admission_id)
           + (select count(*) from billing where admission_id = p.admission_id)
    from admissions p
)
select *, blocking_rows = 0 as deletable from blocked
