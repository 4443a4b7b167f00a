with counts (report, row_count) as (
    select 'admission_summary', count(*) from {{admission_summary}}
    union all select 'billing_breakdown', count(*) from {{billing_breakdown}}
    union all select 'hospital_scorecard', count(*) from {{hospital_scorecard}}
    union all select 'doctor_leaderboard', count(*) from {{doctor_leaderboard}}
    union all select 'monthly_revenue_trend', count(*) from {{monthly_revenue_trend}}
    union all select 'readmissions', count(*) from {{readmissions}}
    union all select 'bills_above_condition_avg', count(*) from {{bills_above_condition_avg}}
    union all select 'billing_reconciliation', count(*) from {{billing_reconciliation}}
    union all select 'patient_spend_tiers', count(*) from {{patient_spend_tiers}}
    union all select 'admission_trends', count(*) from {{admission_trends}}
    union all select 'seniority_ladder', count(*) from {{seniority_ladder}}
    union all select 'condition_severity', count(*) from {{condition_severity}}
)
select report, date '2025-06-30' as as_of, row_count from counts
