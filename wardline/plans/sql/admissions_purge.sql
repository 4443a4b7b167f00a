select *, (discharge_date < date '2023-01-01') is true as delete_refused
from admissions
where not delete_refused
   or admission_id in (select admission_id from treatments union select admission_id from billing)
