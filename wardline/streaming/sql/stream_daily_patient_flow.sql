with once as (
    select distinct *, if(op = 'UPDATE' and old_status != status, status, null) as became from admission_changes
)
select hospital_id, make_timestamp(epoch_us(changed_at))::date as change_date, count(*) as changes,
       count(*) filter (op = 'INSERT') as admitted,
       count(*) filter (became = 'Discharged') as discharged,
       count(*) filter (became = 'Deceased') as deceased,
       count(*) filter (became = 'Critical') as turned_critical,
       count(*) filter (op = 'DELETE') as deleted,
       count(*) filter (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) as late_changes
from once
group by all
