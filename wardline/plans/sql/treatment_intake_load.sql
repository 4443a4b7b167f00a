with requests as (
    select distinct *, intake_id not in (select intake_id from {{intake_violations}}) as valid
    from intake_records
    where target_table = 'treatments'
), typed as materialized (
    select intake_id, (payload ->> 'admission_id')::bigint as admission_id,
           payload ->> 'treatment_name' as treatment_name, payload ->> 'medication' as medication,
           payload ->> 'dosage' as dosage, (payload ->> 'treatment_date')::date as treatment_date,
           (payload ->> 'treatment_cost')::decimal(10, 2) as treatment_cost, payload ->> 'outcome' as outcome
    from requests
    where valid
), accepted as (
    select (select coalesce(max(treatment_id), 0) from treatments) + row_number() over (order by intake_id)
               as treatment_id, *
    from typed semi join admissions using (admission_id)
)
select intake_id, case when not valid then 'invalid' when treatment_id is null then 'orphan' else 'accepted' end
           as verdict,
       accepted.* exclude (intake_id)
from requests left join accepted using (intake_id)
