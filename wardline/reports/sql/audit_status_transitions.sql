with updates as (
    select *, regexp_extract(notes, '^Status changed from "([^"]+)" to "([^"]+)"', ['old', 'new']) as noted
    from audit_log
    where table_name = 'Admissions' and operation = 'UPDATE'
)
select coalesce(strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m'), 'unknown') as month,
       if(noted['old'] != '', noted['old'], 'unknown') as old_status,
       if(noted['new'] != '', noted['new'], 'unknown') as new_status,
       count(*) as entries, count(distinct record_id) as stays
from updates
group by all
