select bill_id, full_name, s.medical_condition, total_amount, avg_billing as condition_avg
from billing
join admissions s using (admission_id)
join patients using (patient_id)
join {{condition_avg_billing}} means on means.medical_condition = lower(s.medical_condition)
