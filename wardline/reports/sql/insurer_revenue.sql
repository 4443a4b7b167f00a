select if(i.provider_id is null, 'uninsured', 'insurer') as payer, i.provider_id, provider_name, coverage_type,
       count(bill_id) as bills,
       coalesce(sum(total_amount), 0)::decimal(24, 2) as billed,
       coalesce(sum(insurance_covered), 0)::decimal(24, 2) as covered,
       coalesce(sum(patient_paid), 0)::decimal(24, 2) as patient_paid,
       covered::double / nullif(billed, 0)::double as coverage_ratio,
       count(*) filter (payment_status = 'Rejected') as rejected_bills,
       count(*) filter (insurance_covered > max_coverage) as over_limit_bills,
       count(*) filter (insurance_covered > total_amount) as over_total_bills
from insurance_providers i full join billing b on b.provider_id = i.provider_id
group by 1, 2, 3, 4
