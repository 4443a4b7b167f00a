select distinct patient_id, full_name, blood_type
from patients join admissions using (patient_id)
where lower(medical_condition) = 'bronchial infection'
