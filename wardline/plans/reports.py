"""Entry points that run the read-only reports on an input directory. See `wardline.reports` for details."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.defaults import AS_OF, AUDIT_START_TIME, RECORDS_START_DATE
from wardline.integrity import guard
from wardline.reports import (
    audit,
    bills,
    conditions,
    donors,
    hospitals,
    patients,
    quality,
    returns,
    stays,
    treatments,
    workforce,
)
from wardline.sources.warehouse import read_tables


def admission_summary(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each stay with its patient age, care team, length of stay and next clinical action."""
    return stays.admission_summary(read_tables(spark, input_dir), as_of)


def critical_patients(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return open stays of critical or admitted patients, with contact and billing details."""
    return stays.critical_patients(read_tables(spark, input_dir), as_of)


def admission_trends(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly admission counts with the month-over-month change."""
    return stays.admission_trends(read_tables(spark, input_dir), as_of)


def daily_bed_occupancy(
    spark: SparkSession,
    input_dir: str,
    start: date = RECORDS_START_DATE,
    end: date = AS_OF,
) -> DataFrame:
    """Count occupied beds per hospital for each day in a date range."""
    return stays.daily_bed_occupancy(read_tables(spark, input_dir), start, end)


def readmissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stays that follow a discharge, with 30-day and 90-day readmission flags."""
    return returns.readmissions(read_tables(spark, input_dir))


def hospital_readmission_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 30-day and 90-day readmission rates per discharging hospital and year."""
    return returns.hospital_readmission_rates(read_tables(spark, input_dir))


def care_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group stays linked by 30-day readmissions into care episodes, with their billing."""
    return returns.care_episodes(read_tables(spark, input_dir))


def patient_cohort_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count returning patients in each subsequent month, by monthly first-admission cohort."""
    return returns.patient_cohort_returns(read_tables(spark, input_dir))


def hospital_scorecard(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize volume, length of stay, revenue and acuity per hospital."""
    return hospitals.hospital_scorecard(read_tables(spark, input_dir), as_of)


def hospital_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each hospital's revenue by payer and its outstanding balance."""
    return hospitals.hospital_revenue(read_tables(spark, input_dir))


def network_revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up revenue by month, year, hospital and network."""
    return hospitals.network_revenue_rollup(read_tables(spark, input_dir))


def billing_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bill with its insurer, outstanding balance and coverage percentage."""
    return bills.billing_breakdown(read_tables(spark, input_dir))


def monthly_revenue_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue by payment month, with a running total and a moving average."""
    return bills.monthly_revenue_trend(read_tables(spark, input_dir))


def billing_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each bill against its stay's treatment costs and treatment history."""
    return bills.billing_reconciliation(read_tables(spark, input_dir))


def underbilled_stays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stays whose current treatment costs exceed the billed amount."""
    return bills.underbilled_stays(read_tables(spark, input_dir))


def insurer_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize revenue, rejections and overpayments per insurer and for the uninsured."""
    return bills.insurer_revenue(read_tables(spark, input_dir))


def receivables_aging(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bucket each hospital's outstanding balances by days since discharge."""
    return bills.receivables_aging(read_tables(spark, input_dir), as_of)


def condition_avg_billing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average bill amount per condition."""
    return conditions.condition_avg_billing(read_tables(spark, input_dir))


def bills_with_condition_avg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bill with the average for its condition."""
    return conditions.bills_with_condition_avg(read_tables(spark, input_dir))


def bills_above_condition_avg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bills above the average for their condition."""
    return conditions.bills_above_condition_avg(read_tables(spark, input_dir))


def case_mix_cost_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each hospital's observed billing with the expected billing for its case mix."""
    return conditions.case_mix_cost_index(read_tables(spark, input_dir))


def approx_bill_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of bill amounts per condition."""
    return conditions.approx_bill_quantiles(read_tables(spark, input_dir))


def condition_severity(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a severity score, rank and risk class per condition, weighted by treatment count."""
    return conditions.condition_severity(read_tables(spark, input_dir), as_of)


def condition_severity_per_stay(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a severity score per condition, counting each stay once."""
    return conditions.condition_severity_per_stay(read_tables(spark, input_dir), as_of)


def patient_dashboard(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each patient's lifetime stays, bills and conditions."""
    return patients.patient_dashboard(read_tables(spark, input_dir), as_of)


def patient_spend_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign patients to exact quartiles of lifetime spend."""
    return patients.patient_spend_tiers(read_tables(spark, input_dir))


def approx_spend_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign patients to quartiles of lifetime spend using approximate thresholds."""
    return patients.approx_spend_tiers(read_tables(spark, input_dir))


def open_stay_donor_supply(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the blood donors available to each patient in care."""
    return donors.open_stay_donor_supply(read_tables(spark, input_dir), as_of)


def doctor_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return doctors ranked by volume and revenue, with their success rates."""
    return workforce.doctor_leaderboard(read_tables(spark, input_dir))


def doctor_monthly_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each doctor's monthly stay and treatment counts, ranked within their specialization."""
    return workforce.doctor_monthly_workload(read_tables(spark, input_dir))


def seniority_ladder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every seniority path of up to four doctors who are seven years of experience apart."""
    return workforce.seniority_ladder(read_tables(spark, input_dir))


def seniority_path_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the seniority paths that end at and pass through each doctor."""
    return workforce.seniority_path_counts(read_tables(spark, input_dir))


def treatment_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize outcomes and costs by treatment and medication."""
    return treatments.treatment_outcomes(read_tables(spark, input_dir))


def treatment_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transitions between consecutive treatments within a stay."""
    return treatments.treatment_transitions(read_tables(spark, input_dir))


def stay_consistency_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stays with inconsistent dates, status or care team."""
    return quality.stay_consistency_checks(read_tables(spark, input_dir))


def bill_consistency_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find bills with inconsistent amounts, status or dates."""
    return quality.bill_consistency_checks(read_tables(spark, input_dir))


def duplicate_stays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate stays and their double-billed amounts."""
    return quality.duplicate_stays(read_tables(spark, input_dir))


def duplicate_treatment_charges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate treatments and their excess costs."""
    return quality.duplicate_treatment_charges(read_tables(spark, input_dir))


def duplicate_patient_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster patient registrations that belong to the same person."""
    return quality.duplicate_patient_clusters(read_tables(spark, input_dir))


def person_dashboard(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the patient dashboard with each person's duplicate registrations merged into the first."""
    return patients.patient_dashboard(
        quality.resolve_patient_identities(read_tables(spark, input_dir)), as_of
    )


def change_feed_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stay change events that indicate an earlier event is missing from the feed."""
    return quality.change_feed_gaps(read_tables(spark, input_dir))


def unique_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stays that would have more than one bill if the submitted bills were inserted."""
    return quality.unique_key_conflicts(read_tables(spark, input_dir))


def billing_guard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each submitted bill is rejected for being below its treatment costs."""
    return guard.billing_guard(read_tables(spark, input_dir))


def recent_audit(spark: SparkSession, input_dir: str, entries: int = 10) -> DataFrame:
    """Return the latest audit log entries."""
    return audit.recent_audit(read_tables(spark, input_dir), entries)


def audit_trail_gaps(
    spark: SparkSession, input_dir: str, logging_began: datetime = AUDIT_START_TIME
) -> DataFrame:
    """Find missing, duplicate or orphaned audit log entries for stays."""
    return audit.audit_trail_gaps(read_tables(spark, input_dir), logging_began)


def audit_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count status transitions per month from the audit log."""
    return audit.audit_status_transitions(read_tables(spark, input_dir))
