with calendar as (
    select hospital_id, bed_capacity,
           unnest(generate_series(date '2021-01-01', date '2025-06-30', interval 1 day))::date as census_date
    from hospitals
)
select hospital_id, census_date,
       count(*) filter (admission_date = census_date) as admitted,
       count(*) filter (discharge_date = census_date) as discharged,
       count(*) filter (
           admission_date <= census_date and (discharge_date is null or discharge_date > census_date)
       ) as occupied_beds,
       occupied_beds / nullif(bed_capacity, 0) as occupancy
from calendar left join admissions using (hospital_id)
group by hospital_id, census_date, bed_capacity
