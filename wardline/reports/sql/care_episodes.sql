with linked as (
    select *, admission_date - lag(discharge_date) over stays <= 30 as continues
    from admissions left join billing using (admission_id)
    window stays as (partition by patient_id order by admission_date, admission_id)
), numbered as (
    select *, count(*) filter (continues is not true) over stays as episode
    from linked
    window stays as (partition by patient_id order by admission_date, admission_id)
)
select first(admission_id order by admission_date, admission_id) as first_admission_id, patient_id,
       min(admission_date) as start_date,
       if(bool_or(discharge_date is null), null, max(discharge_date)) as end_date,
       count(*) as stays, count(distinct hospital_id) as hospitals,
       coalesce(sum(total_amount), 0)::decimal(24, 2) as billed
from numbered
group by patient_id, episode
