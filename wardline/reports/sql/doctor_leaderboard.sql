with figures as (
    select doctor_id, count(*) as n, sum(total_amount) as revenue, count(*) filter (test_results = 'Normal') as good
    from admissions join billing using (admission_id)
    group by 1
), board as (
    from figures join doctors using (doctor_id) join hospitals using (hospital_id)
)
select doctor_id, full_name as doctor_name, specialization, hospital_name, n as total_patients,
       round((revenue * 1000)::hugeint // n * 0.001, 2)::decimal(12, 2) as avg_billing,
       revenue::decimal(24, 2) as total_revenue_generated, good as normal_outcomes,
       round(good * 10000 // n * 0.01, 1)::decimal(4, 1) as success_rate_pct,
       1 + (select count(*) from board where n > this.n) as rank_by_volume,
       1 + (select count(distinct revenue) from board where revenue > this.revenue) as rank_by_revenue,
       round(
           (select count(*) from board where n < this.n) * 1000 // (select greatest(count(*) - 1, 1) from board)
           * 0.001, 2
       )::decimal(3, 2) as percentile_by_volume
from board this
