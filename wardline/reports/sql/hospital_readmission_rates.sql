with followed as (
    select hospital_id, discharge_date,
           lead(admission_date) over stays - discharge_date as gap,
           lead(hospital_id) over stays as next_hospital
    from admissions
    window stays as (partition by patient_id order by admission_date, admission_id)
)
select hospital_id, year(discharge_date)::int as discharge_year, count(*) as discharges,
       count(*) filter (gap <= 30) as readmitted_30,
       count(*) filter (gap <= 90) as readmitted_90,
       count(*) filter (gap <= 30 and next_hospital != hospital_id) as readmitted_30_elsewhere,
       readmitted_30 / discharges as rate_30, readmitted_90 / discharges as rate_90
from followed
where discharge_date is not null
group by 1, 2
