with bills as (
    select *, coalesce(insurance_covered, 0) as covered, total_amount - covered - coalesce(patient_paid, 0) as owed
    from billing left join admissions using (admission_id) left join insurance_providers using (provider_id)
), assessed as (
    select bill_id, admission_id, hospital_id,
           total_amount < 0 as negative_total,
           owed < 0 as overpaid,
           covered > 0 and provider_id is null as covered_without_insurer,
           covered > max_coverage as covered_over_limit,
           payment_status = 'Paid' and owed > 0 as paid_with_balance,
           payment_status = 'Paid' and payment_date is null as paid_without_date,
           payment_status in ('Pending', 'Rejected') and payment_date is not null as dated_but_unpaid,
           payment_date < admission_date as paid_before_admission
    from bills
)
select bill_id, rule, admission_id, hospital_id
from (unpivot assessed on columns(* exclude (bill_id, admission_id, hospital_id)) into name rule value broken)
where broken
