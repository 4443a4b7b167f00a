select doctor_id, strftime(admission_date, '%Y-%m') as month, specialization,
       count(distinct admission_id) as stays, count(distinct patient_id) as patients,
       count(treatment_id) as treatments, coalesce(sum(treatment_cost), 0)::decimal(24, 2) as treatment_cost,
       rank() over (partition by specialization, month order by stays desc) as rank_in_specialization
from admissions join doctors using (doctor_id) left join treatments using (admission_id)
group by 1, 2, 3
