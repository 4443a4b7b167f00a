select admission_id, patient_id, hospital_id, doctor_id, admission_date, room_number, medical_condition,
       test_results, status, last_change_id
from {{admission_changes_merge}}
where discharge_date is null and status in ('Critical', 'Admitted')
