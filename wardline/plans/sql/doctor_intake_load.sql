with requests as (
    select distinct *, intake_id not in (select intake_id from {{intake_violations}}) as valid
    from intake_records
    where target_table = 'doctors'
), typed as materialized (
    select intake_id, (payload ->> 'hospital_id')::bigint as hospital_id,
           (payload ->> 'department_id')::bigint as department_id, payload ->> 'full_name' as full_name,
           payload ->> 'specialization' as specialization, (payload ->> 'years_exp')::tinyint as years_exp,
           payload ->> 'contact_email' as contact_email, (payload ->> 'joining_date')::date as joining_date,
           if(json_exists(payload, 'status'), payload ->> 'status', 'Active') as status
    from requests
    where valid
), placed as (
    from typed semi join hospitals using (hospital_id) semi join departments using (department_id)
), accepted as (
    select (select coalesce(max(doctor_id), 0) from doctors) + row_number() over (order by intake_id) as doctor_id, *
    from placed
    where lower(contact_email) not in (select lower(contact_email) from doctors)
      and intake_id in (select min(intake_id) from placed group by lower(contact_email))
)
select intake_id,
       case
           when not valid then 'invalid'
           when intake_id not in (select intake_id from placed) then 'orphan'
           when doctor_id is null then 'duplicate'
           else 'accepted'
       end as verdict,
       accepted.* exclude (intake_id)
from requests left join accepted using (intake_id)
