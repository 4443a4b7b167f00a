with at_every_level as (
    select * exclude (hospital_id),
           unnest(['month', 'year', 'hospital', 'network']) as level,
           unnest([hospital_id, hospital_id, hospital_id, null]) as hospital_id,
           unnest([strftime(admission_date, '%Y-%m'), strftime(admission_date, '%Y'), 'all', 'all']) as period
    from (from admissions join billing using (admission_id))
)
select level, hospital_id, period, count(*) as admissions, count(distinct patient_id) as unique_patients,
       sum(total_amount)::decimal(24, 2) as gross_revenue,
       sum(insurance_covered)::decimal(24, 2) as insured_amount,
       sum(patient_paid)::decimal(24, 2) as collected_from_patients,
       (gross_revenue - insured_amount - collected_from_patients)::decimal(24, 2) as uncollected
from at_every_level
group by 1, 2, 3
