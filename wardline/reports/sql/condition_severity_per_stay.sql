select lower(medical_condition) as medical_condition, count(*) as stays,
       count(*) filter (admission_id in (select admission_id from treatments where outcome = 'Failed'))
           as stays_with_failure,
       avg(coalesce(discharge_date, date '2025-06-30') - admission_date) as avg_los,
       sum(total_amount)::double / count(*) as avg_cost,
       avg(
           if(admission_type = 'Emergency', 30, 0) + if(test_results = 'Abnormal', 25, 0)
           + if(status in ('Critical', 'Deceased'), 25, 0)
       ) + avg_los / 3 + avg_cost / 15000 as severity_score
from admissions join billing using (admission_id)
group by 1
