with matching as (
    select patient_id, full_name as patient_name, dob, blood_type
    from patients
    where contains(lower(full_name), 'quorvane')
)
select treatment_id, patient_id, patient_name, (20250630 - strftime(dob, '%Y%m%d')::int) // 10000 as age,
       blood_type, admission_id, admission_date, discharge_date,
       (coalesce(discharge_date, date '2025-06-30') - admission_date)::int as los_days,
       admission_type, medical_condition, test_results, status as admission_status, doctor_name, specialization,
       hospital_name, treatment_name, medication, treatment_cost, outcome as treatment_outcome,
       total_amount, insurance_covered, patient_paid, payment_status
from treatments
join admissions using (admission_id)
join billing using (admission_id)
join matching using (patient_id)
join hospitals using (hospital_id)
join (select doctor_id, full_name as doctor_name, specialization from doctors) using (doctor_id)
where year(admission_date) in (2022, 2023, 2024)
