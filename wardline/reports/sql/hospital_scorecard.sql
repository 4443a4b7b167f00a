with stays as (
    select *, coalesce(discharge_date, date '2025-06-30') - admission_date as days
    from admissions join billing using (admission_id)
)
select hospital_id, hospital_name, type as hospital_type, state,
       count(*) as total_admissions, count(distinct patient_id) as unique_patients,
       round(sum(days) * 100 // count(*) * 0.01, 1)::decimal(10, 1) as avg_los_days,
       sum(total_amount)::decimal(24, 2) as total_revenue,
       round((total_revenue * 1000)::hugeint // count(*) * 0.001, 2)::decimal(12, 2) as avg_bill_per_admission,
       sum(insurance_covered)::decimal(24, 2) as total_insured,
       sum(patient_paid)::decimal(24, 2) as total_patient_paid,
       count(*) filter (status = 'Critical') as critical_cases,
       count(*) filter (test_results = 'Abnormal') as abnormal_results
from stays join hospitals using (hospital_id)
group by 1, 2, 3, 4
having count(*) >= 3
