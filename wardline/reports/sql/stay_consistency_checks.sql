with assessed as (
    select s.admission_id, s.patient_id, s.hospital_id,
           s.discharge_date < s.admission_date as ends_before_start,
           s.admission_date < p.dob as before_birth,
           s.discharge_date is null and s.status in ('Discharged', 'Deceased') as open_but_ended,
           s.discharge_date is not null and s.status in ('Admitted', 'Critical') as closed_but_active,
           doc.hospital_id != s.hospital_id as doctor_elsewhere,
           dep.hospital_id != s.hospital_id as department_elsewhere,
           exists (
               from admissions e
               where e.patient_id = s.patient_id
                 and (e.admission_date, e.admission_id) < (s.admission_date, s.admission_id)
                 and (e.discharge_date is null or e.discharge_date > s.admission_date)
           ) as overlaps_earlier
    from admissions s
    left join patients p on p.patient_id = s.patient_id
    left join doctors doc on doc.doctor_id = s.doctor_id
    left join departments dep on dep.department_id = s.department_id
)
select admission_id, rule, patient_id, hospital_id
from (unpivot assessed on columns(* exclude (admission_id, patient_id, hospital_id)) into name rule value broken)
where broken
