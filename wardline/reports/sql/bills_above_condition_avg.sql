with bills as (
    select *, (total_amount * 1000)::hugeint as mills,
           sum(mills) over alike as all_mills, count(*) over alike as n
    from billing join admissions using (admission_id)
    window alike as (partition by lower(medical_condition))
)
select bill_id, full_name as patient_name, medical_condition, hospital_name, total_amount as this_bill,
       round(all_mills // n * 0.001, 2)::decimal(12, 2) as condition_avg_bill,
       round((mills * n - all_mills) // n * 0.001, 2)::decimal(14, 2) as above_avg_by,
       payment_status
from bills join patients using (patient_id) join hospitals using (hospital_id)
where mills * n > all_mills
