select admission_id, hospital_id, bill_id, total_amount, count(treatment_id) as num_treatments,
       coalesce(sum(treatment_cost), 0)::decimal(24, 2) as treatment_total,
       (treatment_total - coalesce(total_amount, 0))::decimal(24, 2) as shortfall
from admissions left join billing using (admission_id) left join treatments using (admission_id)
group by 1, 2, 3, 4
having shortfall > 0
