with newest as (
    select submission_id, admission_id, provider_id, total_amount, insurance_covered, patient_paid,
           payment_status, payment_date
    from bill_submissions semi join admissions using (admission_id)
    where total_amount is not null
      and (provider_id is null or provider_id in (select provider_id from insurance_providers))
      and (payment_status in ('Paid', 'Pending', 'Partially Paid', 'Rejected')) is not false
    qualify row_number() over (partition by admission_id order by submission_id desc) = 1
)
select *, 'kept' as action from billing anti join newest using (admission_id)
union all
select bill_id, newest.* exclude (submission_id), 'updated' from newest join billing using (admission_id)
union all
select (select coalesce(max(bill_id), 0) from billing) + row_number() over (order by submission_id),
       * exclude (submission_id), 'inserted'
from newest anti join billing using (admission_id)
where total_amount >= (select coalesce(sum(treatment_cost), 0) from treatments where admission_id = newest.admission_id)
