"""End-to-end nightly write pipeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, size, when

from wardline.changes.audit import log_changes
from wardline.changes.bills import (
    DUPLICATE_BILL_REASON,
    validate_submissions,
    get_first_insertable_submissions,
    insert_rejection_reasons,
)
from wardline.changes.feed import merge_changes
from wardline.changes.ids import next_id
from wardline.functions.money import sum_or_zero
from wardline.operators.numbering import with_row_number
from wardline.schema import BILL_SUBMISSIONS, BILLING
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion, Warehouse, read_tables

HOSPITAL_TOTALS = "hospital_totals"
BILLED_SUBMISSIONS = "billed_submissions"
UNUSED_SUBMISSIONS = "unused_submissions"

_FIRST_NEW_BILL_KEY = "nightly first new bill"


def nightly_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and audit-log admission changes, bill unbilled stays, then publish and return hospital totals.

    Each of the three steps is committed as it completes, with the totals last. A restart on the same
    feed files resumes from the first incomplete step. The feeds may redeliver records from earlier
    runs; nothing is logged, billed or quarantined twice.
    """
    feeds = read_tables(spark, input_dir)
    fingerprint = feeds.fingerprint("admission_changes", "bill_submissions")
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    warehouse.run_once(
        "nightly stays", fingerprint, partial(_refresh_stays, feeds.admission_changes)
    )
    warehouse.run_once(
        "nightly bills", fingerprint, partial(_add_bills, feeds.bill_submissions)
    )
    warehouse.run_once("nightly totals", fingerprint, _refresh_hospital_totals)
    return warehouse.current[HOSPITAL_TOTALS]


def _refresh_stays(changes: DataFrame, draft: DraftVersion) -> None:
    run_concurrently(
        draft.spark,
        [partial(merge_changes, draft, changes), partial(log_changes, draft, changes)],
    )


def _add_bills(submissions: DataFrame, draft: DraftVersion) -> None:
    """Insert the earliest eligible submission for each unbilled stay and quarantine all others."""
    validated = validate_submissions(
        draft.unseen(BILLED_SUBMISSIONS, submissions, "submission_id"), draft
    )
    to_insert = materialize(get_first_insertable_submissions(validated))
    first_id = draft.progress[_FIRST_NEW_BILL_KEY] = next_id(draft, "billing")
    row_reasons = insert_rejection_reasons()
    reasons = (
        when(size(row_reasons) > 0, row_reasons)
        .otherwise(lit([DUPLICATE_BILL_REASON]))
        .alias("reasons")
    )
    unused = validated.join(to_insert, "submission_id", "left_anti").select(
        *BILL_SUBMISSIONS.columns, reasons
    )
    draft.append_each(
        {
            "billing": with_row_number(
                to_insert, ["submission_id"], "bill_id", first_id
            ).select(*BILLING.columns),
            BILLED_SUBMISSIONS: to_insert.select("submission_id", "admission_id"),
            UNUSED_SUBMISSIONS: draft.unseen(
                UNUSED_SUBMISSIONS, unused, "submission_id"
            ),
        }
    )


def _refresh_hospital_totals(draft: DraftVersion) -> None:
    totals = (
        draft.admissions.join(draft.billing, "admission_id", "left")
        .groupBy("hospital_id")
        .agg(
            count("*").alias("stays"),
            count_if(isnull("discharge_date")).alias("open_stays"),
            count("bill_id").alias("billed_stays"),
            count_if(col("bill_id") >= draft.progress[_FIRST_NEW_BILL_KEY]).alias(
                "new_bills"
            ),
            sum_or_zero("total_amount").alias("gross_revenue"),
        )
    )
    draft.replace(HOSPITAL_TOTALS, totals)
