with alike as (
    select *, lower(medical_condition) as condition, row_number() over (
               partition by patient_id, hospital_id, admission_date, condition order by total_amount desc nulls last
           ) as place
    from admissions left join billing using (admission_id)
)
select patient_id, hospital_id, admission_date, condition as medical_condition,
       min(admission_id) as first_admission_id, count(*) as copies, count(bill_id) as bills,
       coalesce(sum(total_amount) filter (place > 1), 0)::decimal(24, 2) as excess_billed
from alike
group by 1, 2, 3, 4
having copies > 1
