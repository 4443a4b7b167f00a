with clusters as materialized {{duplicate_patient_clusters}}, latest as (
    select cluster_id as patient_id, max_by(contact_phone, p.patient_id) as contact_phone,
           max_by(contact_email, p.patient_id) as contact_email, max_by(city, p.patient_id) as city,
           max_by(state, p.patient_id) as state, count(*) as registrations
    from patients p join clusters c on c.patient_id = p.patient_id
    group by cluster_id
), counts as (
    select cluster_id, count(*) as stays, count(*) filter (patient_id != cluster_id) as moved_stays
    from admissions join clusters using (patient_id)
    group by cluster_id
)
select p.* replace (
           coalesce(p.contact_phone, latest.contact_phone) as contact_phone,
           coalesce(p.contact_email, latest.contact_email) as contact_email,
           coalesce(p.city, latest.city) as city, coalesce(p.state, latest.state) as state
       ),
       registrations, coalesce(stays, 0) as stays, coalesce(moved_stays, 0) as moved_stays
from patients p join latest using (patient_id) left join counts on cluster_id = p.patient_id
