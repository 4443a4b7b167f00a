-- Within a run of equal states, a change's place among all changes and among those in that state rise together.
with placed as (
    select admission_id, change_id, status, changed_at, op = 'DELETE' as deleted,
           row_number() over (partition by admission_id order by change_id)
           - row_number() over (partition by admission_id, status, deleted order by change_id) as run
    from (select distinct * from admission_changes)
), runs as (
    select min(change_id) as first_change_id, admission_id, status, deleted,
           arg_min(changed_at, change_id) as valid_from, count(*) as changes
    from placed
    group by admission_id, status, deleted, run
)
select first_change_id, admission_id, status, valid_from,
       lead(valid_from) over (partition by admission_id order by first_change_id) as valid_to, changes
from runs
qualify not deleted
