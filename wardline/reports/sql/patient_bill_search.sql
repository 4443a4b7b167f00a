select admission_id, full_name, admission_date, medical_condition, total_amount
from admissions join billing using (admission_id) join patients using (patient_id)
where regexp_matches(lower(full_name), '(?s)qu.rvane') and year(admission_date) in (2022, 2023, 2024)
