with marked as (
    select *, (provider_id in (select provider_id from insurance_providers where coverage_type = 'Basic'))
              is true as cleared
    from billing
)
select * replace (if(cleared, null, provider_id) as provider_id) from marked
