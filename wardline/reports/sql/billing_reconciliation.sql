with care as (
    select admission_id, count(*) as n, sum(treatment_cost) as cost,
           string_agg(treatment_name, ' → ' order by treatment_date, treatment_id) as journey
    from treatments
    group by 1
)
select admission_id, full_name as patient_name, medical_condition, n as num_treatments,
       cost::decimal(24, 2) as total_treatment_cost, total_amount as billed_amount,
       (total_amount - cost)::decimal(24, 2) as unexplained_gap,
       case
           when unexplained_gap > 10000 then '🔴 High Gap — Audit Required'
           when unexplained_gap > 3000 then '🟡 Moderate Gap'
           else '🟢 Within Normal Range'
       end as gap_flag,
       if(
           strlen(journey) <= 1024,
           journey,
           left(journey, list_max([chars for chars in range(1025) if strlen(left(journey, chars)) <= 1024]))
       ) as treatment_journey,
       payment_status
from care join billing using (admission_id) join admissions using (admission_id) join patients using (patient_id)
