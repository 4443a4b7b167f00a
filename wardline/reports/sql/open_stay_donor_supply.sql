with typed as (
    select patient_id, dob, regexp_extract_all(blood_type, '[AB+]') as antigens
    from patients
    where regexp_full_match(blood_type, '(A|B|AB|O)[+-]')
), givers as (
    select patient_id, dob, antigens, list(hospital_id) as visited
    from typed join admissions using (patient_id)
    where dob between date '1959-07-01' and date '2007-06-30'
    group by all
)
select s.admission_id, s.patient_id, s.hospital_id, p.blood_type,
       count(g.patient_id) as network_donors,
       count(*) filter (list_contains(g.visited, s.hospital_id)) as local_donors,
       first(g.patient_id order by g.dob desc, g.patient_id) filter (list_contains(g.visited, s.hospital_id))
           as youngest_local_donor_id
from admissions s
join patients p on p.patient_id = s.patient_id
left join typed taker on taker.patient_id = s.patient_id
left join givers g on g.patient_id != s.patient_id and list_has_all(taker.antigens, g.antigens)
where s.discharge_date is null and s.status in ('Critical', 'Admitted')
group by 1, 2, 3, 4
