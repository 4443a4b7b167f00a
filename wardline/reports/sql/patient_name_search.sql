select patient_id, full_name, dob, blood_type
from patients
where contains(lower(strip_accents(full_name)), lower(strip_accents('QUÓRVANE')))
