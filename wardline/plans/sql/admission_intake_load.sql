with requests as (
    select distinct *, intake_id not in (select intake_id from {{intake_violations}}) as valid
    from intake_records
    where target_table = 'admissions'
), typed as materialized (
    select intake_id, (payload ->> 'patient_id')::bigint as patient_id,
           (payload ->> 'hospital_id')::bigint as hospital_id, (payload ->> 'doctor_id')::bigint as doctor_id,
           (payload ->> 'department_id')::bigint as department_id,
           (payload ->> 'admission_date')::date as admission_date,
           (payload ->> 'discharge_date')::date as discharge_date, payload ->> 'admission_type' as admission_type,
           (payload ->> 'room_number')::smallint as room_number,
           payload ->> 'medical_condition' as medical_condition, payload ->> 'test_results' as test_results,
           if(json_exists(payload, 'status'), payload ->> 'status', 'Admitted') as status, received_at as created_at
    from requests
    where valid
), accepted as (
    select (select coalesce(max(admission_id), 0) from admissions) + row_number() over (order by intake_id)
               as admission_id, *
    from typed
    semi join patients using (patient_id)
    semi join hospitals using (hospital_id)
    semi join doctors using (doctor_id)
    semi join departments using (department_id)
)
select intake_id, case when not valid then 'invalid' when admission_id is null then 'orphan' else 'accepted' end
           as verdict,
       accepted.* exclude (intake_id)
from requests left join accepted using (intake_id)
