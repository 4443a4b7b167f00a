select s.admission_id, s.patient_id, p.full_name as patient_name,
       (20250630 - strftime(p.dob, '%Y%m%d')::int) // 10000 as current_age,
       p.blood_type, h.hospital_name, h.state, doc.full_name as doctor_name, doc.specialization,
       dep.dept_name as department, s.admission_date, s.discharge_date,
       (coalesce(s.discharge_date, date '2025-06-30') - s.admission_date)::int as los_days,
       s.admission_type, s.medical_condition, s.test_results, s.status as admission_status,
       case s.test_results
           when 'Normal' then 'Cleared for Discharge'
           when 'Abnormal' then 'Needs Immediate Attention'
           when 'Inconclusive' then 'Further Tests Required'
           else 'Awaiting Results'
       end as clinical_action
from admissions s, patients p, hospitals h, doctors doc, departments dep
where p.patient_id = s.patient_id and h.hospital_id = s.hospital_id
  and doc.doctor_id = s.doctor_id and dep.department_id = s.department_id
