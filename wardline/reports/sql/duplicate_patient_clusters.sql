with recursive normalised as (
    select patient_id, dob,
           nullif(trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' '), '') as name,
           nullif(trim(regexp_replace(lower(contact_email), ' +', ' ', 'g'), ' '), '') as email,
           regexp_replace(contact_phone, '[^0-9]', '', 'g') as phone
    from patients
), links (here, there) as (
    select a.patient_id, b.patient_id from normalised a join normalised b using (email)
    union select a.patient_id, b.patient_id from normalised a join normalised b using (dob, name)
    union select a.patient_id, b.patient_id from normalised a join normalised b using (dob, phone)
    where trim(phone, '0') != ''
), reachable (patient_id, other) as (
    select patient_id, patient_id from patients
    union
    select patient_id, there from reachable join links on here = other
)
select patient_id, min(other) as cluster_id, count(*) as cluster_size from reachable group by 1
