with people as (
    select patient_id, full_name, blood_type, (20250630 - strftime(dob, '%Y%m%d')::int) // 10000 as age,
           regexp_extract_all(blood_type, '[AB+]') as antigens
    from patients
    where regexp_full_match(blood_type, '(A|B|AB|O)[+-]')
), visits as (
    select distinct people.*, hospital_id from people join admissions using (patient_id)
), takers as (
    from visits where patient_id in (select patient_id from patients order by 1 limit 2 offset 3)
)
select taker.patient_id as recipient_id, giver.patient_id as donor_id,
       giver.hospital_id as donor_hospital_id, taker.hospital_id as recipient_hospital_id,
       taker.full_name as recipient_name, taker.blood_type as recipient_blood_type,
       giver.full_name as donor_name, giver.blood_type as donor_blood_type, giver.age as donor_age,
       (giver.hospital_id = taker.hospital_id)::int as same_hospital, hospital_name as donor_hospital,
       if(same_hospital = 1, '⭐ Priority — Same Hospital', '   Available — Different Hospital') as match_priority
from takers taker
join visits giver on giver.patient_id != taker.patient_id and list_has_all(taker.antigens, giver.antigens)
join hospitals on hospitals.hospital_id = giver.hospital_id
where giver.age between 18 and 65
