select c.change_id, c.admission_id, c.hospital_id, c.changed_at as discharged_at,
       b.submission_id, b.submitted_at, b.total_amount
from admission_changes c
left join bill_submissions b
    on b.admission_id = c.admission_id and b.submitted_at between c.changed_at and c.changed_at + interval 336 hours
where c.op = 'UPDATE' and c.status = 'Discharged' and c.old_status != c.status
qualify row_number() over (partition by c.change_id order by b.submitted_at, b.submission_id) = 1
