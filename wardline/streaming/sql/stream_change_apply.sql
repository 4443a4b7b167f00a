with checked as (
    select distinct *, if(
        op = 'DELETE',
        admission_id in (select admission_id from treatments union select admission_id from billing),
        not (patient_id in (select patient_id from patients) and hospital_id in (select hospital_id from hospitals)
             and doctor_id in (select doctor_id from doctors)
             and department_id in (select department_id from departments))
    ) as refused
    from admission_changes
), stays as (
    from (
        select admission_id, status, discharge_date, op, change_id from checked where not refused
        union all select admission_id, status, discharge_date, 'stored', null from admissions
    )
    qualify row_number() over (partition by admission_id order by change_id desc nulls last) = 1 and op != 'DELETE'
), entries as (
    select record_id, changed_at from audit_log where table_name = 'Admissions'
    union all
    select record_id, changed_at from {{audit_stream}}
    where change_id in (select change_id from checked where not refused)
), known (id) as (
    select admission_id from admissions union select admission_id from checked
)
select id as admission_id, stays.admission_id is not null as present, status, discharge_date,
       (select count(*) from checked c where refused and c.admission_id = id) as refused_changes,
       (select count(*) from entries where record_id = id) as log_entries,
       (select max(changed_at) from entries where record_id = id) as last_logged_at
from known left join stays on stays.admission_id = id
