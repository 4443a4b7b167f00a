select submission_id, batch_id, admission_id, total_amount, treatment_total,
       (treatment_total - total_amount)::decimal(24, 2) as shortfall, submitted_at
from {{billing_guard}}
join (select distinct submission_id, batch_id, submitted_at from bill_submissions) using (submission_id)
where refused
