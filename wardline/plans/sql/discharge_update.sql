with matched as (
    select *, (discharge_date is null and test_results = 'Normal' and coalesce(status, 'Admitted') = 'Admitted')
              is true as updated
    from admissions
)
select * replace (
           if(updated, date '2025-06-30', discharge_date) as discharge_date,
           if(updated, 'Discharged', status) as status
       ),
       updated and matched.status is not null as audited
from matched
