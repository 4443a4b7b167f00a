select distinct change_id, change_id as log_id, 'Admissions' as table_name, op as operation,
       admission_id as record_id, changed_by, changed_at,
       if(
           op = 'INSERT',
           format(
               'Patient ID {} admitted to Hospital ID {} on {} | Condition: {} | Type: {}',
               patient_id, hospital_id, admission_date, medical_condition, admission_type
           ),
           format(
               'Status changed from "{}" to "{}" for Patient ID {} | Condition: {}',
               old_status, status, patient_id, medical_condition
           )
       ) as notes
from admission_changes
where op = 'INSERT' or (op = 'UPDATE' and old_status != status)
