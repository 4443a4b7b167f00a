select min(treatment_id) as first_treatment_id, admission_id, treatment_name, treatment_date, treatment_cost,
       count(*) as copies, (sum(treatment_cost) - treatment_cost)::decimal(24, 2) as excess_cost
from treatments
group by admission_id, treatment_name, medication, dosage, treatment_date, treatment_cost, outcome
having copies > 1
