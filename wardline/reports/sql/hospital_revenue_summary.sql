with requests as (
    select hospital_id, hospital_name, if(row_number() over by_id = 4, 2023, null) as report_year
    from hospitals
    window by_id as (order by hospital_id)
    qualify row_number() over by_id in (1, 4)
), stays as (
    from admissions join billing using (admission_id)
)
select r.hospital_id, hospital_name as hospital, report_year, count(admission_id) as total_admissions,
       sum(total_amount)::decimal(24, 2) as gross_revenue,
       sum(insurance_covered)::decimal(24, 2) as insured_amount,
       sum(patient_paid)::decimal(24, 2) as collected_from_patients,
       (gross_revenue - insured_amount - collected_from_patients)::decimal(24, 2) as uncollected,
       count(*) filter (payment_status = 'Paid') as fully_paid_bills,
       count(payment_status) - fully_paid_bills as outstanding_bills
from requests r
left join stays s on s.hospital_id = r.hospital_id and (year(admission_date) = report_year) is not false
group by 1, 2, 3
