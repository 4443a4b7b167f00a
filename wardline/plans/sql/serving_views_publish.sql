with totals (view_name, row_count, billed) as (
    select 'vw_patient_dashboard', count(*), sum(lifetime_billing) from {{patient_dashboard}}
    union all select 'vw_hospital_revenue', count(*), sum(gross_revenue) from {{hospital_revenue}}
    union all select 'vw_critical_patients', count(*), sum(total_amount) from {{critical_patients}}
)
select view_name, row_count, coalesce(billed, 0)::decimal(24, 2) as billed_total from totals
