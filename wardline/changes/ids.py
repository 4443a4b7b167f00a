"""Assign sequential ids to new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.operators.numbering import with_row_number
from wardline.schema import STORED_TABLES
from wardline.sources.tables import Tables


def next_id(tables: Tables, table: str, hint: int | None = None) -> int:
    """Return the table's maximum id plus one, or 1 if the table is empty.

    `hint` is the expected result and lets the scan skip files with lower ids. A wrong hint only affects performance.
    """
    row_id = col(STORED_TABLES[table].id)
    df = tables[table]
    for candidates in [df.where(row_id >= hint - 1), df] if hint else [df]:
        max_id = candidates.agg(F.max(row_id)).first()[0]
        if max_id is not None:
            return max_id + 1
    return 1


def with_new_ids(
    df: DataFrame, tables: Tables, table: str, order: Sequence[str]
) -> DataFrame:
    """Add the id column of `table`, numbering rows by `order` after its maximum id. See `with_row_number`."""
    return with_row_number(df, order, STORED_TABLES[table].id, next_id(tables, table))


def join_ledger_rows(ledger: DataFrame, tables: Tables, table: str) -> DataFrame:
    """Left join a ledger of the ids assigned by a job to the matching rows of `table`."""
    id_column = STORED_TABLES[table].id
    # New ids are the highest, so this lower bound lets the scan skip all pre-existing files.
    recent_rows = tables[table].where(
        col(id_column) >= ledger.agg(F.min(id_column)).scalar()
    )
    return ledger.join(recent_rows, id_column, "left").select(
        *ledger.columns, *STORED_TABLES[table].columns[1:]
    )
