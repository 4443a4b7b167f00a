"""Validate bill submissions and select which to store: atomic batches, or the latest or earliest per admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    size,
    struct,
    when,
)

from wardline.changes.ids import with_new_ids
from wardline.integrity.columns import reason, collect_reasons, value_violation
from wardline.integrity.guard import (
    BELOW_COST_REASON,
    is_below_cost,
    treatment_totals,
    with_treatment_total,
)
from wardline.integrity.keys import with_orphan_reasons
from wardline.operators.claims import resolve_claims_in_order
from wardline.operators.combine import (
    latest_per_key,
    join_lookup,
    filter_by_batch_keys,
    union_all,
)
from wardline.schema import BILLING
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables

DUPLICATE_BILL_REASON = reason("admission_id", "duplicate")


def validate_submissions(submissions: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate and validate submissions, and materialize the result.

    `reasons` lists column and foreign key violations. The admission's `treatment_total` and `stored_bill_id`
    are included because jobs differ in when they apply the below-cost check and allow a second bill.
    """

    def filter_to_submitted_admissions(df: DataFrame) -> DataFrame:
        return filter_by_batch_keys(df, submissions, "admission_id")

    parents = Tables.of(
        admissions=filter_to_submitted_admissions(tables.admissions),
        insurance_providers=tables.insurance_providers,
    )
    stored_bills = filter_to_submitted_admissions(tables.billing).selectExpr(
        "admission_id", "bill_id as stored_bill_id"
    )
    validated = with_orphan_reasons(submissions.distinct(), BILLING, parents)
    validated = join_lookup(validated, stored_bills, "admission_id")
    validated = with_treatment_total(
        validated, filter_to_submitted_admissions(treatment_totals(tables.treatments))
    )
    column_violations = collect_reasons(
        value_violation(field, col(field.name)) for field in BILLING.fields[1:]
    )
    reasons = concat(column_violations, "orphan_reasons").alias("reasons")
    return materialize(
        validated.select(
            *submissions.columns, reasons, "treatment_total", "stored_bill_id"
        )
    )


def insert_rejection_reasons() -> Column:
    """Combine a validated submission's `reasons` with the below-cost check, which applies only to inserts."""
    return concat(
        "reasons", collect_reasons([when(is_below_cost(), BELOW_COST_REASON)])
    )


def with_batch_verdicts(validated: DataFrame) -> DataFrame:
    """Add the batch's `verdict` to each validated submission, as if batches were applied in id order.

    A batch is invalid if any of its bills is. It is a conflict if it contains a duplicate admission, or one
    that has a stored bill or is billed by an earlier committed batch. Otherwise it is committed.
    """
    bills = validated.withColumn("reasons", insert_rejection_reasons())
    has_duplicate_bill = (count("stored_bill_id") > 0) | (
        count_distinct("admission_id") < count("*")
    )
    failure = when(bool_or(size("reasons") > 0), "invalid").when(
        has_duplicate_bill, "conflict"
    )
    bills = join_lookup(
        bills,
        bills.groupBy("batch_id").agg(failure.alias("failure")),
        "batch_id",
        "inner",
    )
    claims = bills.where("failure is null").selectExpr(
        "batch_id as claimant", "admission_id as resource"
    )
    committed = resolve_claims_in_order(claims).selectExpr(
        "claimant as batch_id", "'committed' as success"
    )
    return (
        join_lookup(bills, committed, "batch_id")
        .withColumn("verdict", coalesce("failure", "success", lit("conflict")))
        .drop("failure", "success")
    )


def get_latest_valid_submissions(validated: DataFrame) -> DataFrame:
    """Return the latest valid submission per admission with its `action`, which is null for a below-cost insert."""
    action = when(col("stored_bill_id").isNotNull(), "updated").when(
        ~is_below_cost(), "inserted"
    )
    latest = latest_per_key(
        validated.where("size(reasons) = 0"), ["admission_id"], "submission_id"
    )
    return latest.withColumn("action", action)


def upsert_bills(tables: Tables, latest: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_valid_submissions` and return all bills, each with its `action`.

    Updated bills keep their ids.
    """
    updated = latest.where("action = 'updated'").withColumnRenamed(
        "stored_bill_id", "bill_id"
    )
    inserted = with_new_ids(
        latest.where("action = 'inserted'"), tables, "billing", ["submission_id"]
    )
    unchanged = tables.billing.join(updated, "bill_id", "left_anti").withColumn(
        "action", lit("kept")
    )
    return union_all(
        df.select(*BILLING.columns, "action") for df in (unchanged, updated, inserted)
    )


def get_first_insertable_submissions(validated: DataFrame) -> DataFrame:
    """Return the earliest insertable submission, if any, for each admission without a bill."""
    return (
        validated.where(
            col("stored_bill_id").isNull() & (size(insert_rejection_reasons()) == 0)
        )
        .groupBy("admission_id")
        .agg(
            min_by(
                struct("submission_id", *BILLING.columns[2:]), "submission_id"
            ).alias("earliest")
        )
        .select("admission_id", "earliest.*")
    )
