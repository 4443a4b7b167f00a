with deciding as (
    select *, min(changed_at) over (partition by admission_id) as first_changed_at
    from admission_changes
    qualify row_number() over (partition by admission_id order by change_id desc) = 1
)
select *, null::bigint as last_change_id from admissions anti join deciding using (admission_id)
union all by name
select c.* exclude (change_id, op, old_status, changed_by, changed_at, received_at, first_changed_at),
       if(s.admission_id is null, first_changed_at, s.created_at) as created_at, change_id as last_change_id
from deciding c left join admissions s on s.admission_id = c.admission_id
where op != 'DELETE'
