with counted as (
    select coalesce(admission_id, record_id) as id, admission_id is null as gone, created_at,
           count(*) filter (operation = 'INSERT') as insert_entries,
           count(*) filter (operation = 'UPDATE') as update_entries
    from admissions full join (from audit_log where table_name = 'Admissions') on record_id = admission_id
    group by 1, 2, 3
)
select id as admission_id,
       case
           when gone then 'stay_gone'
           when insert_entries > 1 then 'logged_twice'
           when insert_entries = 0 and created_at >= timestamptz '2024-10-01 00:00:00+00' then 'not_logged'
       end as finding,
       insert_entries, update_entries
from counted
where finding is not null
