with firsts as (
    select patient_id, date_trunc('month', min(admission_date)) as cohort from admissions group by 1
), sizes as (
    select cohort, count(*) as cohort_size from firsts group by 1
)
select strftime(cohort, '%Y-%m') as cohort_month, date_diff('month', cohort, admission_date)::int as months_since,
       cohort_size, count(distinct patient_id) as active_patients, count(*) as stays,
       active_patients / cohort_size as return_rate,
       coalesce(sum(total_amount), 0)::decimal(24, 2) as billed
from admissions join firsts using (patient_id) join sizes using (cohort) left join billing using (admission_id)
group by 1, 2, 3
