select * replace ((select coalesce(max(log_id), 0) from audit_log) + row_number() over (order by change_id) as log_id)
from {{audit_stream}}
where operation = 'INSERT'
