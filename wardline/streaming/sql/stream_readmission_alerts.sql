with known as (
    select patient_id, admission_id, discharge_date, change_id from admission_changes
    union all
    select patient_id, admission_id, discharge_date, null from admissions
)
select c.change_id, c.admission_id, c.patient_id, c.hospital_id, c.admission_date,
       max(k.discharge_date) as prev_discharge_date, (c.admission_date - prev_discharge_date)::int as gap_days
from admission_changes c
join known k on k.patient_id = c.patient_id and k.admission_id != c.admission_id
where c.op = 'INSERT' and k.discharge_date <= c.admission_date and (k.change_id < c.change_id) is not false
group by 1, 2, 3, 4, 5
having gap_days <= 30
