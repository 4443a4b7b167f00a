select treatment_name, coalesce(medication, '(none)') as medication,
       count(*) as treatments, count(distinct admission_id) as stays,
       count(*) filter (outcome = 'Successful') as successful, count(*) filter (outcome = 'Ongoing') as ongoing,
       count(*) filter (outcome = 'Failed') as failed, count(*) filter (outcome = 'Referred') as referred,
       failed / count(*) as failure_rate, sum(treatment_cost)::decimal(24, 2) as total_cost,
       list(treatment_cost order by treatment_cost)[(count(*) + 1) // 2] as median_cost
from treatments
group by 1, 2
