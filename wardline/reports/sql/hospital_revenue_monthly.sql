select hospital_id, strftime(admission_date, '%Y-%m') as month, count(*) as admissions,
       sum(total_amount)::decimal(24, 2) as revenue,
       sum(insurance_covered)::decimal(24, 2) as insured,
       sum(patient_paid)::decimal(24, 2) as collected
from {{hospital_revenue_summary}} join admissions using (hospital_id) join billing using (admission_id)
where (year(admission_date) = report_year) is not false
group by all
