select hospital_id, hospital_name, type as hospital_type, state, bed_capacity,
       count(*) as total_admissions, count(distinct patient_id) as unique_patients,
       count(distinct doctor_id) as active_doctors,
       sum(total_amount)::decimal(24, 2) as gross_revenue,
       sum(insurance_covered)::decimal(24, 2) as insurance_revenue,
       sum(patient_paid)::decimal(24, 2) as patient_revenue,
       (gross_revenue - insurance_revenue - patient_revenue)::decimal(24, 2) as total_outstanding,
       round((gross_revenue * 1000)::hugeint // count(*) * 0.001, 2)::decimal(12, 2) as avg_bill,
       count(*) filter (payment_status = 'Pending') as pending_payments,
       count(*) filter (status = 'Critical') as critical_patients
from admissions join billing using (admission_id) join hospitals using (hospital_id)
group by 1, 2, 3, 4, 5
