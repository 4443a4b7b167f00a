select 'admissions' as table_name, count(*) as row_count from admissions
union all
select 'billing', count(*) from billing
