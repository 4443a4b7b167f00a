with accepted as materialized (
    select distinct * from intake_records
    where target_table = 'patients' and intake_id not in (select intake_id from {{intake_violations}})
)
select intake_id,
       (select coalesce(max(patient_id), 0) from patients) + row_number() over (order by intake_id) as patient_id,
       payload ->> 'full_name' as full_name, (payload ->> 'dob')::date as dob, payload ->> 'gender' as gender,
       payload ->> 'blood_type' as blood_type, payload ->> 'contact_phone' as contact_phone,
       payload ->> 'contact_email' as contact_email, payload ->> 'city' as city, payload ->> 'state' as state,
       received_at as created_at
from accepted
