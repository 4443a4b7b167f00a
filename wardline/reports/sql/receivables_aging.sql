with balances as (
    select hospital_id, patient_id, date '2025-06-30' - discharge_date as days,
           total_amount - coalesce(insurance_covered, 0) - coalesce(patient_paid, 0) as owed
    from billing join admissions using (admission_id)
)
select hospital_id,
       case when days <= 30 then '0-30' when days <= 90 then '31-90' when days > 90 then 'over 90' else 'open' end
           as age_band,
       count(*) as bills, count(distinct patient_id) as patients,
       sum(owed)::decimal(24, 2) as balance, max(owed)::decimal(14, 2) as largest_balance
from balances
where owed > 0
group by all
