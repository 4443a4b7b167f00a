with states as (
    select distinct admission_id, change_id, op, old_status, status from admission_changes
    union all by name
    select admission_id, 'STORED' as op, status from admissions
), followed as (
    select *, (lag(op) over life != 'DELETE') is true as existed, lag(status) over life as known_status
    from states
    window life as (partition by admission_id order by change_id nulls first)
)
select change_id, admission_id,
       case
           when op = 'INSERT' then if(existed, 'delete_missing', null)
           when not existed then 'insert_missing'
           when old_status is distinct from known_status then 'update_missing'
       end as finding,
       known_status, old_status
from followed
where change_id is not null and finding is not null
