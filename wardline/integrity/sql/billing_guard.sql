select submission_id, admission_id, total_amount,
       coalesce(sum(treatment_cost), 0)::decimal(24, 2) as treatment_total,
       (total_amount < treatment_total) is true as refused,
       if(refused, 'Error: Billing total cannot be less than sum of treatment costs.', null) as message
from (select distinct * from bill_submissions) left join treatments using (admission_id)
group by 1, 2, 3
