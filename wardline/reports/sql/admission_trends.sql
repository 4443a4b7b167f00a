with months as (
    select strftime(admission_date, '%Y-%m') as adm_month, count(*) as n,
           count(*) filter (admission_type = 'Emergency') as emergencies,
           sum(coalesce(discharge_date, date '2025-06-30') - admission_date) as days
    from admissions
    group by all
), flanked as (
    select *, (select arg_max(n, adm_month) from months where adm_month < this.adm_month) as earlier,
           (select arg_min(n, adm_month) from months where adm_month > this.adm_month) as later
    from months this
)
select adm_month, n as total_admissions, emergencies as emergency_count,
       round(days * 100 // n * 0.01, 1)::decimal(10, 1) as avg_los,
       earlier as prev_month_admissions, later as next_month_admissions, n - earlier as mom_change,
       round(mom_change * 10000 // earlier * 0.01, 1)::decimal(16, 1) as mom_change_pct,
       (select arg_min(n, adm_month) from months) as first_month_baseline,
       (select max(n) from months) as peak_month_admissions
from flanked
