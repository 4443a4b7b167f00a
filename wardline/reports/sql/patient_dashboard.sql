with figures as (
    select patient_id, count(*) as n, sum(total_amount) as billed, max(admission_date) as last_admission,
           array_to_string(list_sort(list(distinct lower(medical_condition))), ', ') as listed,
           count(*) filter (admission_type = 'Emergency') as emergency_visits,
           count(*) filter (payment_status in ('Pending', 'Partially Paid')) as outstanding_bills
    from admissions join billing using (admission_id)
    group by 1
)
select patient_id, full_name as patient_name, (20250630 - strftime(dob, '%Y%m%d')::int) // 10000 as age,
       gender, blood_type, city, state, n as total_admissions, billed::decimal(24, 2) as lifetime_billing,
       round((billed * 1000)::hugeint // n * 0.001, 2)::decimal(12, 2) as avg_billing, last_admission,
       if(
           strlen(listed) <= 1024,
           listed,
           left(listed, list_max([chars for chars in range(1025) if strlen(left(listed, chars)) <= 1024]))
       ) as conditions_treated,
       emergency_visits, outstanding_bills
from figures join patients using (patient_id)
