select * from audit_log order by changed_at desc nulls last, log_id desc limit 10
