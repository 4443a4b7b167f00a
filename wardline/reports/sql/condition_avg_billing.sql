select lower(medical_condition) as medical_condition,
       round((sum(total_amount) * 1000)::hugeint // count(*) * 0.001, 2)::decimal(12, 2) as avg_billing
from admissions join billing using (admission_id)
group by 1
