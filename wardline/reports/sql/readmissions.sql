with numbered as (
    select *, row_number() over (partition by patient_id order by admission_date, admission_id) as place
    from admissions
)
select later.admission_id, later.patient_id, p.full_name, later.medical_condition, later.admission_date,
       earlier.discharge_date as prev_discharge_date,
       (later.admission_date - earlier.discharge_date)::int as days_since_last_discharge,
       earlier.medical_condition as prev_condition,
       case
           when days_since_last_discharge <= 30 then '🚨 30-Day Readmission'
           when days_since_last_discharge <= 90 then '⚠️  90-Day Readmission'
           else 'Routine Admission'
       end as readmission_flag
from numbered later
join numbered earlier on earlier.patient_id = later.patient_id and earlier.place = later.place - 1
join patients p on p.patient_id = later.patient_id
where earlier.discharge_date is not null
