with offers as (
    select admission_id, arg_min(total_amount, submission_id) as offered
    from bill_submissions s anti join billing using (admission_id)
    where total_amount >= (select coalesce(sum(treatment_cost), 0) from treatments where admission_id = s.admission_id)
      and (provider_id is null or provider_id in (select provider_id from insurance_providers))
      and (payment_status in ('Paid', 'Pending', 'Partially Paid', 'Rejected')) is not false
    group by 1
)
select hospital_id, count(*) as stays, count(*) filter (discharge_date is null) as open_stays,
       count(total_amount) + count(offered) as billed_stays, count(offered) as new_bills,
       sum(coalesce(total_amount, offered, 0))::decimal(24, 2) as gross_revenue
from {{admission_changes_merge}} left join billing using (admission_id) left join offers using (admission_id)
group by 1
