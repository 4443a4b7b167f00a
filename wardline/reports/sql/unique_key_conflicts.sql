select admission_id, count(*) as submissions, min(submission_id) as first_submission_id,
       max(submission_id) as last_submission_id, bill_id as stored_bill_id
from (select distinct submission_id, admission_id from bill_submissions) left join billing using (admission_id)
where admission_id is not null
group by admission_id, bill_id
having submissions > 1 or bill_id is not null
