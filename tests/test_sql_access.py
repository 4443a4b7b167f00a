"""Test that ad-hoc Spark SQL over the tables and views returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import run_sql, sorted_rows
from wardline.plans.publish import sql_query

MONTHLY_ADMISSIONS_SQL = "(select year(admission_date) * 100 + month(admission_date) as m, count(*) as n from admissions group by 1)"

# Where the dialects differ, the value is a (Spark SQL, DuckDB SQL) tuple.
STATEMENTS = {
    "projection and aliases": "select *, total_amount - patient_paid as rest from billing",
    "comparisons and three-valued logic": """
        select bill_id from billing
        where (patient_paid > 5 and insurance_covered <= 900) or (payment_status != 'Paid' and total_amount >= 1)
           or provider_id = 2 or total_amount < 0
    """,
    "null, list and range tests": """
        select admission_id from admissions
        where discharge_date is null and test_results is not null and status in ('Critical', 'Admitted')
          and admission_date between '2022-01-01' and '2024-12-31' and (null is null or room_number = 0)
    """,
    "patterns": "select patient_id from patients where full_name ilike '%qu_rvane%'",
    "cases and predicates as values": """
        select case when total_amount > 5000 then 'high' when total_amount > 0 then 'low' else 'none' end,
               case payment_status when 'Paid' then 1 when 'Pending' then 2 end,
               cast(patient_paid = insurance_covered as int)
        from billing
    """,
    "inner and left joins around stays": """
        select treatment_id, hospital_name, p.full_name, provider_name
        from treatments join admissions using (admission_id) join billing using (admission_id)
        join hospitals using (hospital_id) join patients p using (patient_id)
        left join insurance_providers using (provider_id)
    """,
    "membership and existence": """
        select patient_id from patients p
        where patient_id in (select patient_id from admissions where status = 'Critical')
          and exists (select 1 from admissions s where s.patient_id = p.patient_id and s.discharge_date is null)
    """,
    "a table joined to itself on a computed key": """
        select a.doctor_id, b.doctor_id from doctors a join doctors b on b.years_exp = cast(a.years_exp as int) + 7
    """,
    "chained and joined subqueries": """
        with costs as (select admission_id, sum(treatment_cost) as cost from treatments group by 1),
             dear as (select * from costs where cost > 1000)
        select bill_id, cost from billing join dear using (admission_id)
    """,
    "scalar subqueries": """
        select bill_id, (select max(admission_id) from admissions) from billing b
        where total_amount = (select max(total_amount) from billing where provider_id = b.provider_id)
    """,
    "grouped aggregates": """
        select hospital_id, count(*), count(discharge_date), count(distinct patient_id), count(distinct doctor_id),
               count(case when status = 'Critical' then 1 end) as critical, max(admission_date)
        from admissions group by hospital_id having critical > 2
    """,
    "global aggregates": "select sum(total_amount) - sum(patient_paid), round(avg(bill_id), 1) from billing",
    "aggregates of nothing": "select count(*), sum(total_amount) from billing where bill_id is null",
    "grouping without aggregates": "select patient_id, hospital_id from admissions group by 1, 2",
    "ordered and distinct lists": (
        """
        select listagg(outcome, '>') within group (order by treatment_id),
               listagg(distinct outcome, ', ') within group (order by outcome)
        from treatments group by admission_id
        """,
        """
        select string_agg(outcome, '>' order by treatment_id), string_agg(distinct outcome, ', ' order by outcome)
        from treatments group by admission_id
        """,
    ),
    "ranks and tiles": """
        select rank() over w, dense_rank() over w, percent_rank() over w, ntile(4) over (order by doctor_id)
        from doctors window w as (order by years_exp desc)
    """,
    "neighbours and frames": f"""
        select m, lag(n) over (order by m), lead(n) over (order by m), first_value(n) over (order by m),
               sum(n) over (order by m rows between unbounded preceding and current row),
               avg(n) over (order by m rows between 2 preceding and current row), sum(n) over (), max(n) over ()
        from {MONTHLY_ADMISSIONS_SQL}
    """,
    "the top rows of a mixed order": "select bill_id from billing order by total_amount desc, admission_id limit 10",
    "unions with repeats": "select full_name from patients union all select full_name from doctors",
    "recursion": """
        with recursive steps (years, depth) as (
            select cast(years_exp as int), 1 from doctors where years_exp = 1
            union all
            select cast(years_exp as int), depth + 1 from steps join doctors on years_exp = years + 7 where depth < 3
        )
        select * from steps
    """,
    "dates": (
        """
        select datediff(discharge_date, admission_date), date_format(admission_date, 'yyyy-MM'), year(admission_date),
               admission_date < current_date + 36500
        from admissions
        """,
        """
        select discharge_date - admission_date, strftime(admission_date, '%Y-%m'), year(admission_date), true
        from admissions
        """,
    ),
    "ages, the time and the user": (
        "select timestampdiff(year, dob, date '2030-06-30'), isnotnull(now()), isnotnull(current_user()) from patients",
        "select date_sub('year', dob, date '2030-06-30'), true, true from patients",
    ),
    "a second join to the stays of one patient": """
        select distinct other.patient_id, other.hospital_id = own.hospital_id
        from admissions other join admissions own on own.patient_id = 1
    """,
    "arithmetic": "select round(total_amount * 3 + 1, 1), round(total_amount, 0), bill_id / 8 from billing",
    "texts": """
        select trim(full_name), coalesce(contact_email, 'none'), contact_phone || ' ' || cast(dob as string)
        from patients
    """,
}


@pytest.fixture(scope="module")
def session(spark, awkward_dir):
    isolated_session = spark.newSession()
    assert (
        sql_query(
            isolated_session, awkward_dir, "select * from vw_hospital_revenue"
        ).count()
        > 0
    )
    return isolated_session


@pytest.mark.parametrize("statement", STATEMENTS.values(), ids=STATEMENTS)
def test_spark_sql_matches_duckdb(session, awkward_dir, statement):
    spark_sql, duckdb_sql = (
        (statement, statement) if isinstance(statement, str) else statement
    )
    expected = sorted_rows(run_sql(duckdb_sql, awkward_dir))
    assert expected
    assert sorted_rows(session.sql(spark_sql).toArrow()) == expected
