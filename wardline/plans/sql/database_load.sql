with good_hospitals as (
    select hospital_id as id from hospitals
    where length(hospital_name) <= 150 and length(city) <= 100 and length(state) <= 50
      and type in ('Public', 'Private', 'Non-Profit')
), good_departments as (
    select department_id as id from departments
    where length(dept_name) <= 100 and hospital_id in (from good_hospitals)
), good_insurers as (
    select provider_id as id from insurance_providers
    where length(provider_name) <= 150 and (length(contact_email) <= 150) is not false
      and coverage_type in ('Basic', 'Standard', 'Premium')
), good_doctors as (
    select doctor_id as id from doctors
    where greatest(length(full_name), length(contact_email)) <= 150 and length(specialization) <= 100
      and (status in ('Active', 'On Leave', 'Resigned')) is not false
      and hospital_id in (from good_hospitals) and department_id in (from good_departments)
      and doctor_id in (select min(doctor_id) from doctors group by lower(contact_email))
), good_patients as (
    select patient_id as id from patients
    where gender in ('Male', 'Female', 'Other') and regexp_full_match(blood_type, '(A|B|AB|O)[+-]')
      and (
          length(full_name) <= 150 and length(contact_phone) <= 20 and length(contact_email) <= 150
          and length(city) <= 100 and length(state) <= 50
      ) is not false
), good_stays as (
    select admission_id as id from admissions
    where admission_type in ('Emergency', 'Elective', 'Urgent') and length(medical_condition) <= 100
      and (test_results in ('Normal', 'Abnormal', 'Inconclusive')) is not false
      and (status in ('Admitted', 'Discharged', 'Critical', 'Deceased')) is not false
      and patient_id in (from good_patients) and hospital_id in (from good_hospitals)
      and doctor_id in (from good_doctors) and department_id in (from good_departments)
), good_treatments as (
    select treatment_id as id from treatments
    where (length(treatment_name) <= 150 and length(medication) <= 150 and length(dosage) <= 100) is not false
      and outcome in ('Successful', 'Ongoing', 'Failed', 'Referred') and admission_id in (from good_stays)
), good_bills as (
    select bill_id as id from billing
    where (payment_status in ('Paid', 'Pending', 'Partially Paid', 'Rejected')) is not false
      and admission_id in (from good_stays) and (provider_id is null or provider_id in (from good_insurers))
), good_entries as (
    select log_id as id from audit_log
    where (length(table_name) <= 100 and length(changed_by) <= 100) is not false
      and operation in ('INSERT', 'UPDATE', 'DELETE')
), counts (table_name, rows_read, rows_loaded, highest) as (
    select 'hospitals', (select count(*) from hospitals), count(*), max(id) from good_hospitals
    union all select 'departments', (select count(*) from departments), count(*), max(id) from good_departments
    union all select 'insurance_providers', (select count(*) from insurance_providers), count(*), max(id)
    from good_insurers
    union all select 'doctors', (select count(*) from doctors), count(*), max(id) from good_doctors
    union all select 'patients', (select count(*) from patients), count(*), max(id) from good_patients
    union all select 'admissions', (select count(*) from admissions), count(*), max(id) from good_stays
    union all select 'treatments', (select count(*) from treatments), count(*), max(id) from good_treatments
    union all select 'billing', (select count(*) from billing), count(*), max(id) from good_bills
    union all select 'audit_log', (select count(*) from audit_log), count(*), max(id) from good_entries
)
select table_name, rows_read, rows_loaded, rows_read - rows_loaded as rows_rejected,
       coalesce(highest + 1, 1) as next_id
from counts
