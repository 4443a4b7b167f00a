with steps as (
    select admission_id, treatment_name as from_treatment, lead(treatment_name) over journey as to_treatment,
           lead(treatment_date) over journey - treatment_date as days
    from treatments
    window journey as (partition by admission_id order by treatment_date, treatment_id)
)
select from_treatment, to_treatment, count(*) as transitions, count(distinct admission_id) as stays,
       count(*) / sum(count(*)) over (partition by from_treatment) as share, avg(days) as avg_days_between
from steps
where to_treatment is not null
group by 1, 2
