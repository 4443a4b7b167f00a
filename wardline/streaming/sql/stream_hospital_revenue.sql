with in_force as (
    from (from bill_submissions where total_amount is not null union all by name from billing)
    qualify row_number() over (partition by admission_id order by submission_id desc nulls last) = 1
)
select hospital_id, count(*) as billed_stays, sum(total_amount)::decimal(24, 2) as gross_revenue,
       sum(coalesce(insurance_covered, 0))::decimal(24, 2) as insurance_revenue,
       sum(coalesce(patient_paid, 0))::decimal(24, 2) as patient_revenue,
       (gross_revenue - insurance_revenue - patient_revenue)::decimal(24, 2) as total_outstanding,
       count(*) filter (payment_status = 'Pending') as pending_payments
from in_force join admissions using (admission_id)
group by 1
