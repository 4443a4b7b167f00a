with assessed as (
    select distinct *, intake_id in (select intake_id from {{intake_violations}}) as faulty from intake_records
)
select if(target_table in ('patients', 'admissions', 'treatments', 'doctors'), target_table, 'unknown') as target,
       make_timestamp(epoch_us(received_at))::date as received_date,
       count(*) filter (not faulty) as staged, count(*) filter (faulty) as quarantined
from assessed
group by all
