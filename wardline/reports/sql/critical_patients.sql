with in_care as (from admissions where discharge_date is null and status in ('Critical', 'Admitted'))
select admission_id, patient_id, patient_name, blood_type, contact_phone, admission_date,
       (date '2025-06-30' - admission_date)::int as days_admitted,
       medical_condition, room_number, admission_type, test_results,
       hospital_name, doctor_name, doctor_email, total_amount, payment_status
from in_care
join billing using (admission_id)
join hospitals using (hospital_id)
join (select patient_id, full_name as patient_name, blood_type, contact_phone from patients) using (patient_id)
join (select doctor_id, full_name as doctor_name, contact_email as doctor_email from doctors) using (doctor_id)
