with recursive chains as (
    select years_exp as years, [doctor_id] as members from doctors where years_exp between 1 and 7
    union all
    select senior.years_exp, list_append(members, senior.doctor_id)
    from chains join doctors senior on senior.years_exp = years + 7
    where len(members) < 4
), memberships as (
    select unnest(members) as doctor_id, generate_subscripts(members, 1) as place, len(members) as size from chains
)
select doctor_id, years_exp, max(place)::int as band_level,
       count(*) filter (place = size) as paths_ending, count(place) as paths_through
from doctors left join memberships using (doctor_id)
group by all
