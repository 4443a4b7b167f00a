with moved as materialized (
    select stays.* replace (coalesce(cluster_id, stays.patient_id) as patient_id)
    from admissions stays left join {{duplicate_patient_clusters}} people on people.patient_id = stays.patient_id
)
from (with admissions as (from moved) from {{patient_dashboard}})
