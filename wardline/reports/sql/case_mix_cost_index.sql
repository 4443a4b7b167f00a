with bills as (
    select hospital_id, total_amount, sum(total_amount) over alike as all_amounts, count(*) over alike as n
    from billing join admissions using (admission_id)
    window alike as (partition by lower(medical_condition))
)
select hospital_id, count(*) as stays, sum(total_amount)::decimal(24, 2) as observed_total,
       fsum(all_amounts::double / n) as expected_total,
       observed_total::double / nullif(expected_total, 0) as cost_index,
       count(*) filter (total_amount * n > all_amounts) as bills_above_expected
from bills
group by 1
