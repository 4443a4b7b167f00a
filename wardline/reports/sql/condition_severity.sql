with cases as (
    select *, coalesce(discharge_date, date '2025-06-30') - admission_date as days,
           total_amount - insurance_covered - patient_paid as owed
    from treatments join admissions using (admission_id) join billing using (admission_id)
), figures as (
    select lower(medical_condition) as medical_condition, count(*) as total_cases,
           round(sum(days) * 100 // count(*) * 0.01, 1)::decimal(10, 1) as avg_los,
           round((sum(total_amount) * 1000)::hugeint // count(*) * 0.001, 2)::decimal(12, 2) as avg_cost,
           count(*) filter (admission_type = 'Emergency') as emergency_count,
           count(*) filter (test_results = 'Abnormal') as abnormal_count,
           count(*) filter (status in ('Critical', 'Deceased')) as critical_count,
           count(*) filter (outcome = 'Failed') as failed_treatments,
           round((sum(owed) * 1000)::hugeint // nullif(count(owed), 0) * 0.001, 2)::decimal(14, 2)
               as avg_outstanding_balance
    from cases
    group by 1
), scored as (
    select *, round((
               1500000 * (30 * emergency_count + 25 * abnormal_count + 25 * critical_count)::hugeint
               + total_cases * (50000 * (avg_los * 10)::hugeint + (avg_cost * 100)::hugeint)
           ) // (1500 * total_cases) * 0.001, 2)::decimal(12, 2) as severity_score
    from figures
)
select *, 1 + (select count(*) from scored where severity_score > this.severity_score) as severity_rank,
       case
           when severity_score >= 40 then '🔴 Critical Condition'
           when severity_score >= 25 then '🟠 High Risk'
           when severity_score >= 15 then '🟡 Moderate Risk'
           else '🟢 Manageable'
       end as risk_classification
from scored this
