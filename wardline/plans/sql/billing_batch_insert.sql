-- Only batches that share a stay with another depend on the order, so only those are tried one by one.
with recursive batches as (
    select batch_id, count(*) as bill_count, list(admission_id) as stays,
           bool_and((
               admission_id in (select admission_id from admissions)
               and (provider_id is null or provider_id in (select provider_id from insurance_providers))
               and (payment_status in ('Paid', 'Pending', 'Partially Paid', 'Rejected')) is not false
               and total_amount >= (
                   select coalesce(sum(treatment_cost), 0) from treatments where admission_id = s.admission_id
               )
           ) is true) as valid,
           count(distinct admission_id) < count(*) or bool_or(admission_id in (select admission_id from billing))
               as clashes
    from (select distinct * from bill_submissions) s
    group by 1
), claims as (
    select batch_id, unnest(stays) as stay from batches where valid and not clashes
), rivals as materialized (
    select batch_id, stays, row_number() over (order by batch_id) as turn
    from batches
    where batch_id in (select batch_id from claims qualify count(*) over (partition by stay) > 1)
), tried (turn, batch_id, lost, billed) as (
    select 0::bigint, null::bigint, false, []::bigint[]
    union all
    select rivals.turn, rivals.batch_id, list_has_any(billed, stays),
           if(list_has_any(billed, stays), billed, billed || stays)
    from tried join rivals on rivals.turn = tried.turn + 1
), verdicts as (
    select batch_id, bill_count,
           case
               when not valid then 'invalid'
               when clashes or batch_id in (select batch_id from tried where lost) then 'conflict'
               else 'committed'
           end as verdict
    from batches
)
select *, if(
           verdict = 'committed',
           (select coalesce(max(bill_id), 0) from billing)
           + sum(bill_count) over (partition by verdict order by batch_id) - bill_count + 1,
           null
       )::bigint as first_bill_id
from verdicts
