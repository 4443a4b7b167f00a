select a.admission_id, date '2025-06-30' as as_of, a.hospital_id, hospital_name, a.patient_id,
       p.full_name as patient_name, a.doctor_id, d.full_name as doctor_name, admission_date, discharge_date,
       discharge_date is null as is_open, (coalesce(discharge_date, as_of) - admission_date)::int as los_days,
       admission_type, medical_condition, test_results, a.status,
       (select count(*) from treatments t where t.admission_id = a.admission_id) as num_treatments,
       (select coalesce(sum(treatment_cost), 0) from treatments t where t.admission_id = a.admission_id)::decimal(24, 2)
           as treatment_total,
       bill_id, provider_name as insurer, total_amount, insurance_covered, patient_paid,
       (total_amount - insurance_covered - patient_paid)::decimal(14, 2) as outstanding_balance,
       payment_status, payment_date
from admissions a
left join hospitals h on h.hospital_id = a.hospital_id
left join patients p on p.patient_id = a.patient_id
left join doctors d on d.doctor_id = a.doctor_id
left join billing b on b.admission_id = a.admission_id
left join insurance_providers i on i.provider_id = b.provider_id
