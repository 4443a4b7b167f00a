select admission_id, patient_id, admission_date, medical_condition
from admissions
where patient_id = (select min(patient_id) from patients) and year(admission_date) in (2022, 2023, 2024)
