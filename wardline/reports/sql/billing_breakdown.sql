select bill_id, full_name as patient_name, medical_condition, hospital_name, provider_name as insurer,
       coverage_type, total_amount, insurance_covered, patient_paid,
       (total_amount - insurance_covered - patient_paid)::decimal(14, 2) as outstanding_balance,
       round(
           (insurance_covered * 100)::hugeint * 10000 // nullif((total_amount * 100)::hugeint, 0) * 0.01, 1
       )::decimal(16, 1) as insurance_coverage_pct,
       payment_status, coalesce(strftime(payment_date, '%Y-%m-%d'), 'Not Yet Paid') as payment_date
from billing
left join insurance_providers using (provider_id)
join admissions using (admission_id)
join patients using (patient_id)
join hospitals using (hospital_id)
