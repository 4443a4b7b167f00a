"""Rules that concern several rows: unique keys and references between tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import StringType

from wardline.integrity.columns import reason, collect_reasons, value_violation
from wardline.operators.combine import join_lookup, filter_by_batch_keys, union_all
from wardline.operators.spread import (
    distinct_keys,
    fits_single_task,
    repartition_by_key_count,
)
from wardline.schema import STORED_TABLES, Field, OnDelete, TableSpec
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables


def normalized_key(field: Field) -> Column:
    """The value that must be unique. Texts that differ only in case count as the same."""
    return lower(field.name) if isinstance(field.type, StringType) else col(field.name)


def find_orphans(
    rows: DataFrame,
    field: Field,
    tables: Tables,
    parents: int | None = None,
    flag: str | None = None,
) -> DataFrame:
    """The rows whose reference `field` names no row of its parent. A null reference passes.

    A large parent is compared with the distinct references, now, so a hot one counts once. Those that
    are missing are normally few. Written out first, they are broadcast and `rows` never shuffle.
    Give the number of `parents`, or a bound on it, if that is known already.

    With `flag` all rows are returned, and a column of that name marks the orphans. Other checks can then
    share the scan.
    """
    key, child = field.name, rows.alias("child")
    refers = col(key).isNotNull()
    parent_ids = tables[field.parent].select(key)
    parents = parent_ids.count() if parents is None else parents

    def is_among(ids: DataFrame) -> Column:
        return ids.where(col(key) == col(f"child.{key}").outer()).exists()

    if fits_single_task(rows.sparkSession, parents):
        is_orphan = refers & ~is_among(broadcast(parent_ids))
    else:
        # An anti join could be moved below the `distinct`, and so back to all rows.
        known = repartition_by_key_count(parent_ids, key, parents).withColumn(
            "found", lit(True)
        )
        missing = (
            distinct_keys(rows.where(refers), key, parents)
            .join(known, key, "left")
            .where("found is null")
        )
        is_orphan = refers & is_among(materialize(missing.select(key)))
    return child.withColumn(flag, is_orphan) if flag else child.where(is_orphan)


def prune_parent_tables(rows: DataFrame, tables: Tables) -> Tables:
    """The parent tables narrowed to what `rows` refer to, so that checking a few rows shuffles none of them."""
    return Tables(
        lambda parent: filter_by_batch_keys(
            tables[parent], rows, STORED_TABLES[parent].id
        )
    )


def with_orphan_reasons(rows: DataFrame, spec: TableSpec, tables: Tables) -> DataFrame:
    """Add `orphan_reasons`, an array with one reason for each reference that names no parent."""
    columns, faults = rows.columns, []
    for field in spec.references:
        found = f"found_{field.name}"
        rows = rows.join(
            tables[field.parent].selectExpr(field.name, f"true as {found}"),
            field.name,
            "left",
        )
        faults.append(
            when(
                col(field.name).isNotNull() & col(found).isNull(),
                reason(field.name, "orphan"),
            )
        )
    return rows.select(*columns, collect_reasons(faults).alias("orphan_reasons"))


def repeats(
    rows: DataFrame,
    field: Field,
    row_id: str,
    stored: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """The `row_id` of each row whose unique `field` is taken, in `stored` or by a row with a lower id.

    Give the `count` of the rows if it is known already.
    """
    count = rows.count() if count is None else count
    claims = rows.select(row_id, normalized_key(field).alias("key")).where(
        "key is not null"
    )
    holders = claims
    if stored is not None:
        taken = filter_by_batch_keys(
            stored.select(normalized_key(field).alias("key")), claims, "key"
        )
        holders = claims.unionByName(taken, allowMissingColumns=True)
    contested = (
        repartition_by_key_count(holders, "key", count)
        .groupBy("key")
        .agg(
            F.min(row_id).alias("first"),
            F.count(row_id).alias("claims"),
            F.count("*").alias("holders"),
        )
        .where("claims > 0 and holders > 1")
    )
    if not fits_single_task(rows.sparkSession, count):
        # Contested keys are normally few. Written out first, they are broadcast and the claims shuffle only once.
        contested = materialize(contested)
    loses = (col("holders") > col("claims")) | (col(row_id) > col("first"))
    return join_lookup(claims, contested, "key", "inner").where(loses).select(row_id)


def find_violations(
    rows: DataFrame,
    spec: TableSpec,
    tables: Tables,
    stored: DataFrame | None = None,
    columns: Iterable[str] | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """The id and a `reason` for each rule on `columns`, by default all, that a row of `rows` breaks.

    Parents are looked up in `tables`, and keys must also differ from those of the `stored` rows.
    Rows that share an id are all at fault. Only ids and keys are shuffled, never whole rows. With
    `stored`, `rows` are taken for a change, and the tables are first narrowed to the keys in it.
    Give the `sizes` of `rows` and of their parents by table, or bounds on them, if those are known already.
    """
    fields = [
        field for field in spec.fields if columns is None or field.name in columns
    ]
    faults = [value_violation(field, col(field.name)) for field in fields]
    flagged, found = rows, []

    @cache
    def count(table: str = spec.name) -> int:
        if sizes:
            return sizes[table]
        return (rows if table == spec.name else tables[table]).count()

    def report(faulty: DataFrame, field: Field, rule: str) -> None:
        found.append(
            faulty.select(spec.id, lit(reason(field.name, rule)).alias("reason"))
        )

    for field in fields:
        if field.name == spec.id:
            ids = rows.select(spec.id)
            if stored is not None:
                ids = ids.union(
                    filter_by_batch_keys(stored.select(spec.id), rows, spec.id)
                )
            # Ids rarely repeat, so counting them before the shuffle would only fill each scanning task's memory.
            uses = (
                repartition_by_key_count(ids.dropna(), spec.id, count())
                .groupBy(spec.id)
                .count()
            )
            report(uses.where("count > 1"), field, "duplicate")
        if field.unique:
            report(repeats(rows, field, spec.id, stored, count()), field, "duplicate")
        if field.parent:
            parents, at_most = (
                (tables, count(field.parent))
                if stored is None
                else (prune_parent_tables(rows, tables), count())
            )
            # Broadcast parents share the scan for column rules. Others may need a shuffle, which must stay narrow.
            if fits_single_task(rows.sparkSession, at_most):
                flag = f"orphan_{field.name}"
                flagged = find_orphans(flagged, field, parents, at_most, flag)
                faults.append(when(col(flag), reason(field.name, "orphan")))
            else:
                report(find_orphans(rows, field, parents, at_most), field, "orphan")
    return union_all(
        [
            flagged.select(spec.id, explode(collect_reasons(faults)).alias("reason")),
            *found,
        ]
    )


def restricting_references(spec: TableSpec) -> list[Field]:
    """The columns through which rows of `spec` keep their parents from being deleted."""
    return [field for field in spec.references if field.on_delete is OnDelete.RESTRICT]


def blocking_rows(tables: Tables) -> DataFrame:
    """For every row that others can block from being deleted: how many do, and so whether it may go.

    Each table is read once, for its own id and all its references, and one shuffle counts them all.
    """
    parents = {
        field.parent
        for spec in STORED_TABLES.values()
        for field in restricting_references(spec)
    }

    def mention(table: str, column: str, refers: bool) -> Column:
        return struct(
            lit(table).alias("parent_table"),
            col(column).alias("parent_id"),
            lit(refers).alias("refers"),
        )

    mentions = []
    for spec in STORED_TABLES.values():
        itself = [mention(spec.name, spec.id, False)] if spec.name in parents else []
        others = [
            mention(field.parent, field.name, True)
            for field in restricting_references(spec)
        ]
        if itself or others:
            mentions.append(tables[spec.name].select(inline(array(*itself, *others))))
    return (
        union_all(mentions)
        .groupBy("parent_table", "parent_id")
        .agg(
            count_if("refers").alias("blocking_rows"),
            bool_and("refers").alias("is_missing"),
        )
        .where("not is_missing")
        .selectExpr(
            "parent_table",
            "parent_id",
            "blocking_rows",
            "blocking_rows = 0 as deletable",
        )
    )
