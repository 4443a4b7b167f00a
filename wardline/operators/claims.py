"""Conflict resolution for all-or-nothing resource claims, equivalent to processing them sequentially."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.combine import join_lookup, union_all
from wardline.operators.components import connected_components
from wardline.sources.scratch import materialize

PARALLEL_PASSES = 3

_WINNERS_PER_BATCH = 10_000


def resolve_claims_in_order(claims: DataFrame) -> DataFrame:
    """Return the claimants that acquire all their resources, given distinct (bigint `claimant`, `resource`) pairs.

    Claimants are processed in ascending order. A claimant that requests an already allocated resource
    acquires nothing, so it blocks no others. Each parallel pass accepts the claimants that rank first
    for all their resources and drops those that conflict with them, which resolves any amount of
    contention on a single resource in one pass. The remaining claims form dependency chains. These are
    split into connected components that share no resource, each resolved sequentially on an executor.
    """
    pending = materialize(claims)
    winners = [pending.select("claimant").limit(0)]
    for _ in range(PARALLEL_PASSES):
        winners.append(materialize(_find_pass_winners(pending)))
        pending = materialize(_filter_pending_claims(pending, winners[-1]))
        if pending.isEmpty():
            return union_all(winners)
    return union_all([*winners, materialize(_resolve_groups_sequentially(pending))])


def _with_first_claimant(pending: DataFrame) -> DataFrame:
    first_claimants = pending.groupBy("resource").agg(F.min("claimant").alias("first"))
    return join_lookup(pending, first_claimants, "resource", "inner")


def _find_pass_winners(pending: DataFrame) -> DataFrame:
    first_claimants = (
        _with_first_claimant(pending)
        .groupBy("claimant")
        .agg(F.min("first").alias("first"))
    )
    return first_claimants.where("first = claimant").select("claimant")


def _filter_pending_claims(pending: DataFrame, winners: DataFrame) -> DataFrame:
    """Drop every claimant that requests a resource allocated to `winners`, including the winners themselves."""
    allocated = pending.join(winners, "claimant", "left_semi").select("resource")
    resolved_claimants = (
        pending.join(allocated, "resource", "left_semi").select("claimant").distinct()
    )
    return join_lookup(pending, resolved_claimants, "claimant", "left_anti")


def _resolve_groups_sequentially(pending: DataFrame) -> DataFrame:
    """Stream each component's claims in order, holding only its allocated resources in memory."""

    def iter_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        claims = (claim for batch in batches for claim in batch.to_pylist())
        for _, component_claims in groupby(claims, itemgetter("component")):
            allocated = set()
            for claimant, claimant_claims in groupby(
                component_claims, itemgetter("claimant")
            ):
                requested = [claim["resource"] for claim in claimant_claims]
                if allocated.isdisjoint(requested):
                    allocated.update(requested)
                    yield claimant

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        winners = iter_winners(batches)
        while chunk := list(islice(winners, _WINNERS_PER_BATCH)):
            yield pa.record_batch({"claimant": chunk})

    components = connected_components(
        _with_first_claimant(pending).selectExpr("first as a", "claimant as b")
    )
    partitioned_df = pending.join(
        components.withColumnRenamed("node", "claimant"), "claimant"
    ).repartition("component")
    return partitioned_df.sortWithinPartitions("component", "claimant").mapInArrow(
        resolve_partition, "claimant bigint"
    )
